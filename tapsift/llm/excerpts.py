"""A per-task inverted index of excerpts that generates candidate pairs for verification.

Its filters are upper bounds on Jaccard similarity. A pair is pruned only if no similar ranges of
the two excerpts could remove another word from the later one.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tapsift.llm.arrays import Words, ragged_range, rolling_hashes

_MAX_CELLS_PER_BATCH = 1 << 15
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class _Balance:
    """Prefix sums scoring shared against unshared tokens: one row per source, one column per token.

    A range can meet the similarity threshold only if its end score is at least its start score.
    """

    lowest_start: np.ndarray
    at_end: np.ndarray

    @classmethod
    def of(
        cls,
        is_shared: np.ndarray,
        start_scores: np.ndarray,
        end_scores: np.ndarray,
        threshold: float,
    ) -> "_Balance":
        """Build the bound, allowing only shared tokens to start or end a range."""
        running_min = np.minimum.accumulate(
            np.where(is_shared, start_scores, np.inf), axis=1
        )
        return cls(
            running_min,
            np.where(
                is_shared, end_scores + (1 - threshold + _ROUNDING_TOLERANCE), -np.inf
            ),
        )

    def ends(self, rows: np.ndarray | slice, latest_starts: np.ndarray) -> np.ndarray:
        """Return a mask of tokens that can end a range starting at or before ``latest_starts``."""
        min_start_scores = self.lowest_start[rows].take(
            latest_starts, axis=1, mode="clip"
        )
        return (min_start_scores <= self.at_end[rows]) & (latest_starts >= 0)

    def start(self, row: int, end: int) -> int:
        """Return the earliest token that can start a range ending at ``end``."""
        return int(np.argmax(self.lowest_start[row] <= self.at_end[row, end]))


class ExcerptIndex:
    """An inverted index of shingle ids over excerpts of at least ``min_tokens``, in document order.

    An excerpt's sources are the excerpts of earlier documents in the other tile, or in the same
    tile if all excerpts belong to one.
    """

    def __init__(
        self, excerpts: pa.Table, width: int, min_tokens: int, min_similarity: float
    ):
        self._tail = width - 1
        self._min_tokens = min_tokens
        self._limit = min_similarity
        words = Words.of(excerpts["excerpt"].combine_chunks())
        self._lengths = np.diff(words.bounds) - self._tail
        self._firsts = self._lengths.cumsum() - self._lengths
        excerpt_indices, offsets = ragged_range(self._lengths)
        hashes = rolling_hashes(words.hashes(), width)[
            words.bounds[excerpt_indices] + offsets
        ]
        self.tokens = np.unique(hashes, return_inverse=True)[1]
        self._column = np.full(self.tokens.max() + 1, -1, np.int32)
        del words, offsets, hashes

        doc_ids = excerpts["doc_id"].to_numpy()
        tiles = excerpts["tile"].to_numpy()
        tile_side = tiles != tiles[0]
        n_excerpts = len(excerpts)
        keys = (
            2 * self.tokens + tile_side[excerpt_indices]
        ) * n_excerpts + excerpt_indices
        keys, first_positions, key_indices = np.unique(
            keys, return_index=True, return_inverse=True
        )
        # Ranks count only a token's first occurrence per excerpt, so they never overstate set size.
        self._is_new = np.zeros(len(key_indices), bool)
        self._is_new[first_positions] = True
        self._rank = self._is_new.cumsum(dtype=np.int32)
        latest_ranks = np.zeros(len(first_positions), np.int32)
        np.maximum.at(latest_ranks, key_indices, self._rank)
        self._earliest_rank = self._rank[first_positions][key_indices]
        self._latest_rank = latest_ranks[key_indices]

        self._postings = excerpt_indices[first_positions]
        probe_keys = ((keys // n_excerpts) ^ int(tile_side.any())) * n_excerpts
        posting_starts = keys.searchsorted(probe_keys)
        posting_ends = keys.searchsorted(
            probe_keys + doc_ids.searchsorted(doc_ids)[self._postings]
        )
        self._first_holder = posting_starts[key_indices]
        self._holders = (posting_ends - posting_starts)[key_indices]

    def span(self, excerpt: int) -> tuple[int, int]:
        """Return the start and end offsets of an excerpt in ``tokens``."""
        return int(self._firsts[excerpt]), int(
            self._firsts[excerpt] + self._lengths[excerpt]
        )

    def suspects(self) -> list[int]:
        """Return the excerpts that share enough tokens with their combined sources to match."""
        shared_counts = np.add.reduceat(self._holders > 0, self._firsts)
        return np.flatnonzero(shared_counts >= self._limit * self._min_tokens).tolist()

    def proposals(
        self, excerpt: int, keep_mask: np.ndarray
    ) -> Iterator[tuple[tuple[int, int], int]]:
        """Yield candidate token ranges of an excerpt, each with a source to verify it against.

        ``keep_mask`` marks the excerpt's words that have not been removed yet. The caller clears it
        in place for each verified passage, and the search continues until no source could remove
        another word.
        """
        token_slice = slice(*self.span(excerpt))
        batch_size = 4
        sources = self._sources(token_slice, keep_mask, 0)
        while len(sources):
            batch_size = min(4 * batch_size, _MAX_CELLS_PER_BATCH // len(keep_mask) + 1)
            n_kept = keep_mask.sum()
            yield from self._propose(token_slice, sources[:batch_size], keep_mask)
            if len(sources := sources[batch_size:]) and keep_mask.sum() < n_kept:
                sources = self._sources(token_slice, keep_mask, sources[0])

    def _sources(
        self, token_slice: slice, keep_mask: np.ndarray, min_source: int
    ) -> np.ndarray:
        """Return the sources that contain one of the excerpt's rare tokens.

        The frequency cutoff is chosen so that the remaining tokens cannot form a match alone.
        """
        frequencies = self._holders[token_slice]
        cutoffs = (1 << np.arange(int(frequencies.max()).bit_length() + 1)) - 1
        frequent_bound = self._containment(token_slice, frequencies > cutoffs[:, None])
        can_match = frequent_bound.ends(
            slice(None), self._latest_starts(keep_mask)
        ).any(axis=1)
        is_rare = (frequencies <= cutoffs[can_match.argmin()]) & self._is_new[
            token_slice
        ]
        is_source = np.zeros(len(self._lengths), bool)
        for start, count in zip(
            self._first_holder[token_slice][is_rare].tolist(),
            frequencies[is_rare].tolist(),
        ):
            is_source[self._postings[start : start + count]] = True
        return min_source + np.flatnonzero(is_source[min_source:])

    def _propose(
        self, token_slice: slice, sources: np.ndarray, keep_mask: np.ndarray
    ) -> Iterator[tuple[tuple[int, int], int]]:
        bounds, rows = self._balances(token_slice, sources), np.arange(len(sources))
        while len(rows):
            latest_starts, n_kept = self._latest_starts(keep_mask), keep_mask.sum()
            valid_ends = np.logical_and(
                *(bound.ends(rows, latest_starts) for bound in bounds)
            )
            is_candidate = valid_ends.any(axis=1)
            rows = rows[is_candidate]
            for row, row_ends in zip(rows, valid_ends[is_candidate], strict=True):
                last = int(np.flatnonzero(row_ends)[-1])
                first = max(bound.start(row, last) for bound in bounds)
                yield (token_slice.start + first, token_slice.start + last + 1), int(
                    sources[row]
                )
                if keep_mask.sum() < n_kept:
                    break
                # Repeated or reordered tokens loosen the bounds, so a match may still be elsewhere.
                yield (token_slice.start, token_slice.stop), int(sources[row])
                rows = rows[1:]
                if keep_mask.sum() < n_kept:
                    break

    def _latest_starts(self, keep_mask: np.ndarray) -> np.ndarray:
        """Return the latest start per end token that covers ``min_tokens`` and a kept word."""
        positions = np.arange(len(keep_mask))
        last_kept = np.maximum.accumulate(np.where(keep_mask, positions, -1))[
            self._tail :
        ]
        return np.minimum(last_kept, positions[: len(last_kept)] - self._min_tokens + 1)

    def _containment(self, token_slice: slice, is_shared: np.ndarray) -> _Balance:
        scores = is_shared.cumsum(axis=1) - self._limit * self._rank[token_slice]
        return _Balance.of(is_shared, scores, scores, self._limit)

    def _balances(
        self, token_slice: slice, sources: np.ndarray
    ) -> tuple[_Balance, _Balance]:
        """Return two bounds: one counts the excerpt's unshared tokens, the other both sides'."""
        tokens = self.tokens[token_slice]
        source_rows, offsets = ragged_range(self._lengths[sources])
        positions = self._firsts[sources][source_rows] + offsets
        self._column[tokens] = np.arange(len(tokens))
        source_columns = self._column[self.tokens[positions]]
        excerpt_columns = self._column[tokens]
        self._column[tokens] = -1

        # Tokens that occur only in a source map to index -1, an extra column that is discarded.
        ranks = np.zeros((2, len(sources), len(tokens) + 1), np.int32)
        ranks[0][source_rows, source_columns] = self._latest_rank[positions]
        ranks[1][source_rows, source_columns] = self._earliest_rank[positions]
        ranks = ranks.take(excerpt_columns, axis=2)
        is_shared = ranks[0] > 0
        weighted_overlap = (1 + self._limit) * is_shared.cumsum(axis=1)
        start_scores, end_scores = weighted_overlap - self._limit * (
            self._rank[token_slice] + ranks
        )
        return self._containment(token_slice, is_shared), _Balance.of(
            is_shared, start_scores, end_scores, self._limit
        )
