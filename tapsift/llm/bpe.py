"""Byte-level byte-pair encoding (BPE) and decoding using a table of merge ranks.

A regex splits each text into pre-tokens. Within a pre-token, the adjacent pair of tokens whose
concatenation has the lowest rank is merged, leftmost first, until no merges remain. Tokens are
stored in a linked list, and pending merges in a bucket queue with one bucket per rank, indexed by
a hierarchical bitmap. Each bucket is merged in a few vectorized operations across all pre-tokens
in a batch, so a million-byte pre-token costs no more per byte than a short one.
"""

import base64
import os
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapsift.llm.arrays import to_list_array, iter_chunk_slices
from tapsift.llm.memory import release_freed_memory, limit_arrow_batch_size

# Pre-tokenization pattern for the 50,000-token byte-level vocabularies. Matches contractions,
# letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The vocabulary is broadcast, so its size must be limited.
MAX_VOCABULARY_BYTES = 1 << 26

_BYTES_AT_ONCE = 4 << 20
_REMEMBERED_IDS = 2 << 20
_ROWS_DECODED_AT_ONCE = 256
_NO_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: each token's rank, which is also its ID, and the pre-tokenization regex."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        if (
            sum(map(len, self.ranks)) + 8 * max(self.ranks.values())
            > MAX_VOCABULARY_BYTES
        ):
            raise ValueError(
                f"a vocabulary may take at most {MAX_VOCABULARY_BYTES} bytes"
            )

    @classmethod
    def read(
        cls, file_name: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
    ):
        """Load one Base64 token and rank per line. ``directory`` defaults to ``$TOKENIZER_DIR``."""
        with open(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name), "rb"
        ) as vocab_file:
            entries = filter(None, map(bytes.split, vocab_file))
            return cls(
                {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
            )

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted keys of all mergeable token pairs and the ranks of the merged tokens."""
        ranks_by_pair = {
            self.ranks[token[:split_idx]] << 32 | self.ranks[token[split_idx:]]: rank
            for token, rank in self.ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in self.ranks and token[split_idx:] in self.ranks
        }
        keys, ranks = np.array(
            [*sorted(ranks_by_pair.items()), (np.iinfo(np.int64).max, _NO_RANK)]
        ).T
        return keys.copy(), ranks.astype(np.int32)


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text`` of each row into a ``token_ids`` column, without special tokens.

    Null or empty text produces an empty array. Rows are encoded independently, so duplicate rows
    are preserved and nulls in other columns have no effect.
    """
    broadcast_tables = docs_df.sparkSession.sparkContext.broadcast(
        (vocabulary.ranks, *vocabulary.pairs())
    )
    pattern = vocabulary.pattern

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pretokenize, cache = regex.compile(pattern).findall, None
        for texts in (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunk_slices(batch, _BYTES_AT_ONCE)
        ):
            # Encode each distinct pre-token once and cache it, resetting the cache to bound memory.
            if cache is None or len(cache.values) > _REMEMBERED_IDS:
                cache_index, cache = defaultdict(count().__next__), to_list_array(
                    [], np.int32
                )
            indices_by_text = []
            for text in texts.cast(pa.binary()).fill_null(b""):
                pretokens = pretokenize(
                    text.as_py().decode(errors="replace"), concurrent=False
                )
                indices_by_text.append(
                    np.fromiter(
                        map(cache_index.__getitem__, pretokens),
                        np.int32,
                        len(pretokens),
                    )
                )
            new_pretokens = [
                pretoken.encode() for pretoken in islice(cache_index, len(cache), None)
            ]
            cache = pa.concat_arrays(
                [cache, merge(new_pretokens, *broadcast_tables.value)]
            )
            yield to_list_array(
                [
                    cache.take(indices).flatten().to_numpy()
                    for indices in indices_by_text
                ],
                np.int32,
            )

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encode_batches(batches)
        release_freed_memory()

    limit_arrow_batch_size(docs_df.sparkSession)
    # Mark the UDF nondeterministic so the optimizer does not re-run it for each column reference.
    return docs_df.withColumn("token_ids", encode_udf.asNondeterministic()("text"))


def decode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The result is null if the array is null, or contains a null or an out-of-vocabulary ID.
    """
    tokens_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    lookup_table = pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)], pa.binary()
    )
    broadcast_tokens = docs_df.sparkSession.sparkContext.broadcast(lookup_table)

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        def decode_chunk(chunk: pa.Array) -> pa.Array:
            ids = chunk.flatten()
            lengths = chunk.value_lengths().fill_null(0).to_numpy()
            is_in_range = pc.and_(
                pc.greater_equal(ids, 0), pc.less(ids, len(broadcast_tokens.value))
            )
            tokens = broadcast_tokens.value.take(pc.if_else(is_in_range, ids, None))
            offsets = np.append(0, lengths.cumsum()).astype(np.int32)
            tokens_by_row = pa.ListArray.from_arrays(
                offsets, tokens, mask=chunk.is_null()
            )
            return pc.binary_join(tokens_by_row, b"")

        chunk_starts = range(0, len(id_lists) + 1, _ROWS_DECODED_AT_ONCE)
        return pa.concat_arrays(
            [
                decode_chunk(id_lists.slice(start, _ROWS_DECODED_AT_ONCE))
                for start in chunk_starts
            ]
        )

    return docs_df.withColumn("decoded", decode_udf("token_ids"))


class RankQueue:
    """A bucket queue of positions by rank, with a 64-ary bitmap hierarchy of non-empty buckets."""

    def __init__(self, num_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = defaultdict(list)
        depth = max(1, -(-(num_ranks - 1).bit_length() // 6))
        self._levels = [
            [0] * ((num_ranks >> 6 * level) + 1) for level in range(1, depth + 1)
        ]

    def __bool__(self) -> bool:
        return bool(self._levels[-1][0])

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank."""
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        group_starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        group_ranges = pairwise([*group_starts.tolist(), len(ranks)])
        for rank, (start, end) in zip(
            ranks[group_starts].tolist(), group_ranges, strict=True
        ):
            if rank not in self._buckets:
                self._flip(rank)
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest-rank bucket, found via the lowest set bit at each level."""
        rank = 0
        for bitmap in reversed(self._levels):
            rank = 64 * rank + (bitmap[rank] & -bitmap[rank]).bit_length() - 1
        self._flip(rank)
        return rank, np.concatenate(self._buckets.pop(rank))

    def _flip(self, rank: int) -> None:
        """Toggle a rank's bit, propagating upward while a word changes between zero and non-zero."""
        for bitmap in self._levels:
            rank, bit = divmod(rank, 64)
            bitmap[rank] ^= 1 << bit
            if bitmap[rank] & ~(1 << bit):
                break


def merge(
    pretokens: Sequence[bytes],
    ranks: dict[bytes, int],
    pair_keys: np.ndarray,
    pair_ranks: np.ndarray,
) -> pa.Array:
    """Return the token IDs of each pre-token. Pre-tokens already in the vocabulary are not split."""

    def get_merge_ranks(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        keys = left_ids.astype(np.int64) << 32 | right_ids
        indices = pair_keys.searchsorted(keys)
        return np.where(pair_keys[indices] == keys, pair_ranks[indices], _NO_RANK)

    def enqueue(positions: np.ndarray) -> None:
        mergeable_pos = positions[merge_ranks[positions] != _NO_RANK]
        queue.push(merge_ranks[mergeable_pos], mergeable_pos)

    # Tokens are indexed by start position. ``merge_ranks`` is the rank of merging each with the next.
    tokens, boundaries = _build_initial_token_ids(pretokens, ranks)
    all_pos = np.arange(len(tokens), dtype=np.int32)
    prev_pos, next_pos = all_pos - 1, all_pos + 1
    merge_ranks = get_merge_ranks(tokens, np.roll(tokens, -1))
    queue = RankQueue(max(ranks.values()) + 1)
    enqueue(all_pos)
    while queue:
        rank, queued_pos = queue.pop()
        if not len(valid_pos := np.sort(queued_pos[merge_ranks[queued_pos] == rank])):
            continue
        starts = _drop_overlapping_pairs(valid_pos, next_pos)
        ends = next_pos[next_pos[starts]]
        merged_ids = np.full(len(starts), rank, np.int32)
        follows_merge = np.append(False, ends[:-1] == starts[1:])
        left_ranks = get_merge_ranks(
            np.where(follows_merge, rank, tokens[prev_pos[starts]]), merged_ids
        )
        right_ranks = get_merge_ranks(merged_ids, tokens[ends])
        if (has_lower_rank := np.minimum(left_ranks, right_ranks) < rank).any():
            # A merge enables a lower-rank merge, so defer the remaining merges in its pre-token.
            pretoken_idx = boundaries.searchsorted(starts)
            prior_counts = has_lower_rank.cumsum() - has_lower_rank
            is_ready = (
                prior_counts == prior_counts[pretoken_idx.searchsorted(pretoken_idx)]
            )
            starts = starts[is_ready]
            ends = ends[is_ready]
            left_ranks = left_ranks[is_ready]
            right_ranks = right_ranks[is_ready]
            follows_merge = follows_merge[is_ready]
            enqueue(valid_pos)
        tokens[next_pos[starts]] = merge_ranks[next_pos[starts]] = _NO_RANK
        tokens[starts], next_pos[starts], prev_pos[ends], merge_ranks[starts] = (
            rank,
            ends,
            starts,
            right_ranks,
        )
        merge_ranks[prev_pos[starts]] = left_ranks
        enqueue(np.concatenate((starts, prev_pos[starts[~follows_merge]])))

    token_pos = np.flatnonzero(tokens != _NO_RANK)
    return pa.ListArray.from_arrays(
        token_pos.searchsorted(boundaries).astype(np.int32), tokens[token_pos]
    )


def _build_initial_token_ids(
    pretokens: Sequence[bytes], ranks: dict[bytes, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated initial IDs of all pre-tokens and the separator positions around them."""
    pretoken_ids = np.array(
        [ranks.get(pretoken, _NO_RANK) for pretoken in pretokens], np.int32
    )
    segments = [b" " if pretoken in ranks else pretoken for pretoken in pretokens]
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    tokens = byte_ids[np.frombuffer(b" ".join([b"", *segments, b""]), np.uint8)]
    boundaries = np.cumsum([0, *(len(segment) + 1 for segment in segments)])
    tokens[boundaries] = _NO_RANK
    tokens[boundaries[:-1][pretoken_ids != _NO_RANK] + 1] = pretoken_ids[
        pretoken_ids != _NO_RANK
    ]
    return tokens, boundaries


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs, as in ``aaaa``."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return positions[(indices - run_starts) % 2 == 0]
