"""An exact Jaccard similarity join on word n-gram sets that clusters near-duplicate documents.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(WWW 2008). With n-grams ordered from rare to frequent, two similar sets must share an n-gram in
their prefixes. Length, positional and suffix filters prune most of the pairs that do, and text is
fetched only for the remaining candidates.

A cluster of near-duplicates has quadratically many edges, but few are needed to connect it.
Identical sets are therefore deduplicated first, each set is then verified against one likely
original, and only sets still in different components are joined. No edge between two components
is missed.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapsift.functions.names import unique_column_name
from tapsift.llm.arrays import (
    CASE_FOLDING_TABLE,
    Words,
    distinct,
    to_list_array,
    iter_chunk_slices,
    rolling_hashes,
)
from tapsift.llm.frames import (
    HOT_KEY_SAMPLE_FRACTION,
    among,
    split_by_bitmap_filter,
    add_group_leader,
    exclude_documents,
)
from tapsift.llm.memory import limit_arrow_batch_size
from tapsift.operators.components import connected_components
from tapsift.workspace import materialize

# Frequencies are counted in a fixed-size hash table. A collision only changes an n-gram's sort
# position, which affects performance but not correctness.
_COUNTERS, _COUNTER_BLOCKS = 1 << 22, 256
_LEVEL_BITS, _LENGTH_BITS = 5, 6

# A set's parity signature stores the parity of its n-gram count in each hash range, with at least
# two ranges per n-gram. For a posting's suffix, it is XOR-folded into this many 64-bit words.
_SUFFIX_WORDS = 8

# Approximate number of sets per tile. Sets sharing an n-gram are compared by tile pair.
TILE = 1024


@dataclass(frozen=True)
class _JaccardThreshold:
    """A Jaccard threshold and its derived bounds, computed in exact integer arithmetic."""

    percent: int
    width: int

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct n-gram ids of each text."""
        for chunk_slice in iter_chunk_slices(texts):
            words = Words.of(texts[chunk_slice], CASE_FOLDING_TABLE)
            hashes = words.hashes()
            lengths = words.ends - words.starts
            ngrams = _compute_ngram_ids(hashes, lengths, self.width)
            for start, end in words.by_text():
                if end - start >= self.width:
                    yield distinct(ngrams[start : end - self.width + 1])
                else:
                    yield _compute_ngram_ids(
                        hashes[start:end], lengths[start:end], max(end - start, 1)
                    )

    def prefix_length(self, size: int) -> int:
        return size * (100 - self.percent) // 100 + 1

    def reached(self, overlap, total_size):
        """Check whether ``overlap`` meets the threshold for two sets of combined ``total_size``."""
        return overlap * (100 + self.percent) >= total_size * self.percent

    def may_link(self, a: Column, b: Column) -> Column:
        """Apply the length filter, and the positional filter at the first shared n-gram."""
        size_a = a["size"].cast("long")
        size_b = b["size"].cast("long")
        passes_length_filter = (
            F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * self.percent
        )
        max_overlap = F.least(size_a - a["position"], size_b - b["position"])
        return passes_length_filter & self.reached(max_overlap, size_a + size_b)

    def suffixes_may_link(self, a: Column, b: Column) -> Column:
        """Apply the suffix filter: each differing parity bit implies an unshared n-gram."""
        total_size = a["size"].cast("long") + b["size"]
        differing_bits = (
            a["suffix"][k].bitwiseXOR(b["suffix"][k]) for k in range(_SUFFIX_WORDS)
        )
        min_unshared = sum(
            map(F.bit_count, differing_bits), a["position"] + b["position"]
        )
        return self.reached(F.shiftright(total_size - min_unshared, 1), total_size)


def cluster_near_duplicates(
    docs: DataFrame, min_percent: int = 80, width: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    Each text becomes a set of distinct ``width``-word shingles, with ASCII letters lowercased; a
    shorter text becomes a single shingle. Two documents are linked if their Jaccard similarity is
    at least ``min_percent`` percent, including ties. ``component_id`` is the minimum id in the
    connected component. Texts of any length are compared in full, using 64-bit n-gram hashes.

    A text that is null or has no words has an empty set and no links. Rows that share a ``doc_id``
    are all returned and count as one document with the links of all their texts. Rows with a null
    id are not compared and get a null component. Other columns are ignored.
    """
    if not 0 < min_percent <= 100 or width < 1:
        raise ValueError("min_percent must be from 1 to 100, and width at least 1")
    limit_arrow_batch_size(docs.sparkSession)
    similarity = _JaccardThreshold(min_percent, width)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    frequency_levels = docs.sparkSession.sparkContext.broadcast(
        _estimate_frequency_levels(texts, similarity)
    )
    signatures = materialize(_build_set_signatures(texts, similarity, frequency_levels))
    sets, duplicate_edges = _deduplicate_sets(signatures)

    rank = F.struct((-F.col("copies")).alias("rarity"), "position", "doc_id", "size")
    sample = _postings(sets.sample(HOT_KEY_SAMPLE_FRACTION, seed=0))
    shared_postings = add_group_leader(_postings(sets), "ngram", rank, sample)
    checked_pairs = materialize(
        _pair_with_likely_originals(shared_postings, similarity), within=signatures
    )
    components = _assign_components(
        duplicate_edges.union(_verify_pairs(checked_pairs, sets, texts, similarity)),
        signatures,
    )

    for sample_size in (16**iteration for iteration in count(1)):
        cross_group_postings = _get_cross_group_postings(
            shared_postings, components, signatures
        )
        mean_outsiders, max_members = cross_group_postings.agg(
            F.avg("outsiders"), F.max("members")
        ).first()
        if max_members is None:
            break
        # While an exhaustive join would be far from linear, merge components using a sample first.
        is_final_round = mean_outsiders <= TILE or sample_size >= max_members
        postings = materialize(
            _add_suffix_parities(cross_group_postings, sets), within=signatures
        )
        candidates = _generate_candidate_pairs(
            postings, similarity, None if is_final_round else sample_size
        )
        new_pairs = materialize(
            candidates.join(checked_pairs, ["low", "high"], "left_anti"),
            within=signatures,
        )
        checked_pairs = checked_pairs.union(new_pairs)
        edges = materialize(
            _verify_pairs(new_pairs, sets, texts, similarity), within=signatures
        )
        if not edges.isEmpty():
            components = _assign_components(edges.union(components), signatures)
        if is_final_round:
            break

    return signatures.join(components, "doc_id", "left").select(
        "doc_id",
        F.col("size").cast("long").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, min_percent: int = 80, width: int = 5
) -> DataFrame:
    """Keep the document with the lowest id in each cluster from ``cluster_near_duplicates``.

    All columns are preserved. If several rows share that id, the one whose JSON representation
    sorts first is kept. Rows with a null id are always kept.
    """
    is_canonical = F.col("doc_id") == F.col("component_id")
    affected_ids = materialize(
        cluster_near_duplicates(docs, min_percent, width)
        .groupBy("doc_id", "component_id")
        .count()
        .filter(~is_canonical | (is_canonical & (F.col("count") > 1)))
    )
    unaffected_docs = exclude_documents(docs, affected_ids)
    repeated_ids = affected_ids.filter(is_canonical)
    if repeated_ids.isEmpty():
        return unaffected_docs
    row_col = unique_column_name("row", docs)
    return unaffected_docs.unionByName(
        among(docs, repeated_ids)
        .withColumn(row_col, F.struct("*"))
        .groupBy("doc_id")
        .agg(F.min_by(row_col, F.to_json(row_col)).alias(row_col))
        .select(f"{row_col}.*")
    )


def _compute_ngram_ids(
    hashes: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Hash n-grams so longer ones sort first, as they tend to be rarer given similar counts."""
    cumulative_lengths = np.append(0, lengths.cumsum())
    inverted_lengths = (
        (1 << _LENGTH_BITS)
        - 1
        - (cumulative_lengths[width:] - cumulative_lengths[:-width])
    ).clip(0)
    hash_bits = rolling_hashes(hashes, width) >> _LENGTH_BITS
    return inverted_lengths.view(np.uint64) << (64 - _LENGTH_BITS) | hash_bits


def _estimate_frequency_levels(
    texts: DataFrame, similarity: _JaccardThreshold
) -> np.ndarray:
    """Return a log-scale level per counter for how far its corpus-wide count exceeds the median."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_COUNTERS, np.uint32)
        for batch in batches:
            for ngrams in similarity.sets(batch["text"]):
                counters[ngrams & (_COUNTERS - 1)] += 1
        blocks = counters.reshape(_COUNTER_BLOCKS, -1)
        packed = [
            block.astype(np.min_scalar_type(block.max())).tobytes() for block in blocks
        ]
        yield pa.record_batch({"block": range(_COUNTER_BLOCKS), "counts": packed})

    def sum_block_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_COUNTERS // _COUNTER_BLOCKS, np.uint64)
        for batch in batches:
            for counts in batch["counts"].to_pylist():
                total += np.frombuffer(counts, f"u{len(counts) // len(total)}")
        yield pa.record_batch(
            {"block": [key[0].as_py()], "counts": [total.astype("f4").tobytes()]}
        )

    schema = "block long, counts binary"
    partial_counts = texts.select("text").mapInArrow(count_partition, schema)
    counts = np.zeros((_COUNTER_BLOCKS, _COUNTERS // _COUNTER_BLOCKS), np.float32)
    for block, total in (
        partial_counts.groupBy("block").applyInArrow(sum_block_counts, schema).collect()
    ):
        counts[block] = np.frombuffer(total, np.float32)
    median, p99 = np.quantile(counts[0], (0.5, 0.99)).tolist()
    excess = np.floor((counts.ravel() - median).clip(0) / max(p99 - median, 1))
    return np.frexp(excess)[1].clip(0, (1 << _LEVEL_BITS) - 1).astype(np.uint8)


def _assign_hash_ranges(ngrams: np.ndarray, n_ranges: int) -> np.ndarray:
    return (ngrams >> 16 & (n_ranges - 1)).astype(np.intp)


def _fold_parity(parity: bytes, n_words: int) -> np.ndarray:
    return np.bitwise_xor.reduce(np.frombuffer(parity, np.uint64).reshape(-1, n_words))


def _build_set_signatures(
    texts: DataFrame, similarity: _JaccardThreshold, frequency_levels: Broadcast
) -> DataFrame:
    """Compute the size, fingerprint, prefix and parity signature of each text's n-gram set."""

    @F.arrow_udf("size int, fingerprint binary, prefix array<long>, parity binary")
    def compute_signatures(batch: pa.Array) -> pa.Array:
        sizes = []
        fingerprints = []
        prefixes = []
        parities = []
        for ngrams in similarity.sets(batch):
            levels = frequency_levels.value[ngrams & (_COUNTERS - 1)].astype(np.uint64)
            ranked_ngrams = np.sort(
                levels << (63 - _LEVEL_BITS) | ngrams >> (_LEVEL_BITS + 1)
            )
            n_ranges = max(64 * _SUFFIX_WORDS, 2 << len(ngrams).bit_length())
            range_counts = np.bincount(
                _assign_hash_ranges(ranked_ngrams, n_ranges), minlength=n_ranges
            )
            sizes.append(len(ngrams))
            fingerprints.append(hashlib.blake2b(ngrams, digest_size=16).digest())
            prefixes.append(
                ranked_ngrams[: similarity.prefix_length(len(ngrams))].copy()
            )
            parities.append(np.packbits(range_counts & 1).tobytes())
        return pa.StructArray.from_arrays(
            [
                pa.array(sizes, pa.int32()),
                pa.array(fingerprints, pa.binary()),
                to_list_array(prefixes, np.int64),
                pa.array(parities, pa.binary()),
            ],
            ["size", "fingerprint", "prefix", "parity"],
        )

    signatures = texts.select("doc_id", compute_signatures("text").alias("set"))
    return signatures.select(
        F.monotonically_increasing_id().alias("set_id"), "doc_id", "set.*"
    )


def _deduplicate_sets(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct sets with their ``copies`` counts, and edges to their duplicates."""
    valid_sets = signatures.filter(F.col("doc_id").isNotNull() & (F.col("size") > 0))
    fingerprint_counts = valid_sets.groupBy("fingerprint").count()
    duplicate_fingerprints = materialize(
        fingerprint_counts.filter(F.col("count") > 1), within=signatures
    )
    candidates, unique_sets = split_by_bitmap_filter(
        valid_sets, duplicate_fingerprints, F.xxhash64("fingerprint")
    )
    deduplicated = materialize(
        candidates.groupBy("fingerprint").agg(
            F.count("*").alias("copies"),
            *(F.min(name).alias(name) for name in ("set_id", "doc_id")),
            *(F.first(name).alias(name) for name in ("size", "prefix", "parity")),
        ),
        within=signatures,
    )
    canonical_ids = deduplicated.select("fingerprint", F.col("doc_id").alias("one"))
    edges = candidates.join(canonical_ids, "fingerprint").select(
        "one", F.col("doc_id").alias("other")
    )
    return deduplicated.unionByName(unique_sets.withColumn("copies", F.lit(1))), edges


def _postings(sets: DataFrame) -> DataFrame:
    exploded_prefix = F.posexplode("prefix").alias("position", "ngram")
    return sets.select("set_id", "doc_id", "size", "copies", exploded_prefix)


def _select_distinct_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Deduplicate pairs, preserving their orientation so that only ``other`` can be a hot key."""
    pair_key = F.least(left_col, right_col).alias("low"), F.greatest(
        left_col, right_col
    ).alias("high")
    return df.groupBy(*pair_key).agg(
        F.min(left_col).alias("one"), F.max(right_col).alias("other")
    )


def _pair_with_likely_originals(
    shared_postings: DataFrame, similarity: _JaccardThreshold
) -> DataFrame:
    """Pair each set with the most frequent ``leader`` among its prefix n-grams."""
    leader = F.col("leader")
    best_candidates = (
        shared_postings.filter(leader["doc_id"] != F.col("doc_id"))
        .filter(similarity.may_link(F.struct("size", "position"), leader))
        .groupBy("doc_id", leader["doc_id"].alias("original"))
        .count()
        .groupBy("doc_id")
        .agg(F.max_by("original", F.struct("count", "original")).alias("original"))
    )
    return _select_distinct_pairs(best_candidates, "doc_id", "original")


def _get_cross_group_postings(
    shared_postings: DataFrame, components: DataFrame, signatures: DataFrame
) -> DataFrame:
    """Return the postings of n-grams whose sets still span more than one component.

    ``members`` counts an n-gram's sets, and ``outsiders`` those outside its ``largest`` component.
    If several n-grams occur in exactly the same sets, as in a shared passage, only the first is kept.
    """
    # Both joins are against tables that grow with the corpus, so merge hints prevent broadcasting.
    labelled_postings = materialize(
        shared_postings.select("ngram", "set_id", "doc_id", "position")
        .join(components.hint("merge"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id")),
        within=signatures,
    )
    ngram_stats = F.struct("ngram", "members", "outsiders", "largest")
    cross_group_ngrams = materialize(
        labelled_postings.groupBy("ngram", "component")
        .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("roster"))
        .groupBy("ngram")
        .agg(
            F.sum("n").alias("members"),
            (F.sum("n") - F.max("n")).alias("outsiders"),
            F.max_by("component", "n").alias("largest"),
            F.bit_xor("roster").alias("roster"),
        )
        .filter(F.col("outsiders") > 0)
        .groupBy("roster", "members")
        .agg(F.min(ngram_stats).alias("first"))
        .select("first.*"),
        within=labelled_postings,
    )
    candidates = split_by_bitmap_filter(
        labelled_postings, cross_group_ngrams, F.col("ngram")
    )[0]
    return materialize(
        candidates.join(cross_group_ngrams.hint("merge"), "ngram"),
        within=labelled_postings,
    )


def _add_suffix_parities(postings: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the set's ``size`` and the parity signature of its ``suffix`` to each posting."""

    @F.arrow_udf("array<long>")
    def compute_suffix_parities(
        prefixes: pa.Array, parities: pa.Array, positions: pa.Array
    ) -> pa.Array:
        suffix_parities = []
        for prefix, parity, posting_positions in zip(
            prefixes, parities, positions, strict=True
        ):
            range_ids = _assign_hash_ranges(
                prefix.values.to_numpy(), 64 * _SUFFIX_WORDS
            )
            bit_masks = np.zeros((len(range_ids), 8 * _SUFFIX_WORDS), np.uint8)
            bit_masks[np.arange(len(range_ids)), range_ids // 8] = 128 >> range_ids % 8
            prefix_parities = np.bitwise_xor.accumulate(bit_masks.view(np.uint64))[
                posting_positions.values.to_numpy()
            ]
            suffix_parities.append(
                (prefix_parities ^ _fold_parity(parity.as_py(), _SUFFIX_WORDS)).ravel()
            )
        return to_list_array(suffix_parities, np.int64)

    posting = F.struct(*postings.drop("set_id", "doc_id").columns)
    suffix_parity = F.slice("suffixes", F.col("k") * _SUFFIX_WORDS + 1, _SUFFIX_WORDS)
    return (
        postings.groupBy("set_id")
        .agg(F.collect_list(posting).alias("postings"))
        .join(split_by_bitmap_filter(sets, postings, F.col("doc_id"))[0], "set_id")
        .withColumn(
            "suffixes", compute_suffix_parities("prefix", "parity", "postings.position")
        )
        .select("*", F.posexplode("postings").alias("k", "posting"))
        .select("set_id", "doc_id", "size", "posting.*", suffix_parity.alias("suffix"))
    )


def _generate_candidate_pairs(
    postings: DataFrame, similarity: _JaccardThreshold, sample_size: int | None
) -> DataFrame:
    """Join the sets outside each n-gram's largest component with its other sets, tile by tile.

    If ``sample_size`` is given, only about that many sets per n-gram are used on the right side.
    """

    def assign_tiles(
        df: DataFrame,
        alias: str,
        hash_axis: tuple[str, str],
        replication_axis: tuple[str, str],
    ):
        def count_tiles(size_col: str) -> Column:
            return F.ceil(F.col(size_col) / TILE)

        return df.select(
            "ngram",
            F.struct(
                "doc_id", "size", "position", "suffix", "component", "is_outside"
            ).alias(alias),
            F.pmod(F.xxhash64("set_id"), count_tiles(hash_axis[1])).alias(hash_axis[0]),
            F.explode(F.sequence(F.lit(0), count_tiles(replication_axis[1]) - 1)).alias(
                replication_axis[0]
            ),
        )

    a, b = F.col("a"), F.col("b")
    postings = postings.withColumns(
        {
            "is_outside": F.col("component") != F.col("largest"),
            "partners": F.least("members", F.lit(sample_size)),
        }
    )
    uniform_hash = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / 2.0**52
    sampled_postings = postings.filter(
        uniform_hash * F.col("members") < F.col("partners")
    )
    row_axis = ("row", "outsiders")
    column_axis = ("column", "partners")
    is_cross_component = a["component"] != b["component"]
    if sample_size is None:
        is_cross_component = ~b["is_outside"] | (a["component"] < b["component"])
    joined = (
        assign_tiles(postings.filter("is_outside"), "a", row_axis, column_axis)
        .join(
            assign_tiles(sampled_postings, "b", column_axis, row_axis).hint("merge"),
            ["ngram", "row", "column"],
        )
        .filter(
            is_cross_component
            & similarity.may_link(a, b)
            & similarity.suffixes_may_link(a, b)
        )
    )
    return _select_distinct_pairs(joined, "a.doc_id", "b.doc_id")


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, texts: DataFrame, similarity: _JaccardThreshold
) -> DataFrame:
    """Return the pairs that pass the full-set parity filter and then meet the exact threshold."""

    @F.arrow_udf("long")
    def compute_hamming_distance(
        left_parities: pa.Array, right_parities: pa.Array
    ) -> pa.Array:
        def count_differing_bits(a: bytes, b: bytes) -> int:
            n_words = min(len(a), len(b)) // 8
            return np.bitwise_count(
                _fold_parity(a, n_words) ^ _fold_parity(b, n_words)
            ).sum()

        return pa.array(
            list(
                map(
                    count_differing_bits,
                    left_parities.to_pylist(),
                    right_parities.to_pylist(),
                )
            ),
            pa.int64(),
        )

    @F.arrow_udf("boolean")
    def meets_threshold(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        is_match = [
            similarity.reached(
                len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)
            )
            for a, b in zip(
                similarity.sets(left_texts), similarity.sets(right_texts), strict=True
            )
        ]
        return pa.array(is_match, pa.bool_())

    total_size = F.col("a.size").cast("long") + F.col("b.size")
    max_overlap = F.shiftright(
        total_size - compute_hamming_distance("a.parity", "b.parity"), 1
    )
    with_signatures = _join_pair_values(pairs, sets, F.struct("size", "parity"))
    candidates = with_signatures.filter(
        similarity.reached(max_overlap, total_size)
    ).select("one", "other")
    with_texts = _join_pair_values(
        materialize(candidates, within=pairs), texts, F.col("text")
    )
    return with_texts.filter(meets_threshold("a", "b")).select("one", "other")


def _join_pair_values(pairs: DataFrame, lookup: DataFrame, value: Column) -> DataFrame:
    """Join each distinct ``value`` in ``lookup`` to both sides of a pair, as ``a`` and ``b``."""

    def select_values(id_col: str, alias: str) -> DataFrame:
        candidates = split_by_bitmap_filter(
            lookup, pairs.select(F.col(id_col).alias("doc_id")), F.col("doc_id")
        )[0]
        return candidates.select(F.col("doc_id").alias(id_col), value.alias(alias))

    left_values = (
        select_values("one", "a").groupBy("one").agg(F.collect_set("a").alias("a"))
    )
    with_left_values = (
        pairs.select("one", "other")
        .join(left_values, "one")
        .withColumn("a", F.explode("a"))
    )
    return with_left_values.join(select_values("other", "b").distinct(), "other")


def _assign_components(edges: DataFrame, signatures: DataFrame) -> DataFrame:
    components = connected_components(
        materialize(edges, within=signatures), "one", "other"
    )
    return materialize(
        components.withColumnRenamed("node", "doc_id"), within=signatures
    )
