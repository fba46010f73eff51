"""Remove exact and near-duplicate passages across documents.

The search uses the compact windows of Peng, Wang and Deng, "Near-Duplicate Sequence Search at
Scale for Large Language Model Memorization Evaluation" (SIGMOD 2023). Each text is tokenized into
word shingles. For a given hash function, each node of the shingles' Cartesian tree is a window
``(left, centre, right)`` representing every subsequence within it that contains the centre, since
these share a MinHash. Intersecting the intervals of several hash functions yields spans of
subsequences that share a whole LSH band. Spans with the same band signature are candidates, which
are verified by the Jaccard similarity of their shingles.

Each span is first compared with its leader, the earliest span in its LSH bucket, so the number of
candidates is linear rather than quadratic in the number of copies of a page. The leader may be a
false positive, however, so each follower (non-leader span) with words remaining is also compared
with all earlier followers, tile by tile, and exact fingerprints detect verbatim runs among them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapsift.functions.names import unique_column_name
from tapsift.llm.arrays import (
    CASE_FOLDING_TABLE,
    GOLDEN_RATIO_64,
    Words,
    distinct,
    mix64,
    iter_chunk_slices,
    rolling_hashes,
)
from tapsift.llm.columns import let, words
from tapsift.llm.excerpts import ExcerptIndex
from tapsift.llm.frames import (
    HOT_KEY_SAMPLE_FRACTION,
    join_annotations,
    split_by_bitmap_filter,
    add_group_leader,
)
from tapsift.llm.memory import limit_arrow_batch_size
from tapsift.operators.joins import lookup_join
from tapsift.workspace import materialize

_RANGES = ("start", "end", "source_start", "source_end")
_PASSAGE = pa.struct(
    [
        *((name, pa.int32()) for name in _RANGES),
        ("source_id", pa.int64()),
        ("similarity", "f8"),
    ]
)
_RUN = pa.struct([("signature", pa.int64()), ("starts", pa.list_(pa.int32()))])
_FOLLOWER = pa.struct(
    [
        ("group", "i8"),
        ("start", "i4"),
        ("end", "i4"),
        ("excerpt", "binary"),
        ("kept", "binary"),
    ]
)
_PASSAGE_COLUMNS = "start int, end int, source_start int, source_end int, source_id long, similarity double"
_VERDICT = (
    f"passages array<struct<{_PASSAGE_COLUMNS}>>, "
    "unsettled array<struct<signature long, starts array<int>>>, "
    "followers array<struct<group long, start int, end int, excerpt binary, kept binary>>"
)

_TILE_WORDS = 1 << 18

# Multiplicative hash for positions; multiplying by the modular inverse recovers the position.
_SCATTER = 0x9E3779B1
_GATHER = pow(_SCATTER, -1, 1 << 32)
_LOW_HALF = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Match thresholds and LSH parameters for duplicate passage detection.

    A run of ``min_words`` words with similarity ``s`` to another becomes a candidate with
    probability ``1 - (1 - s ** band_size) ** bands``. Longer passages contain many such runs, so
    their recall is higher.
    """

    min_words: int = 50
    min_similarity: float = 0.8
    width: int = 5
    bands: int = 4
    band_size: int = 2

    def __post_init__(self):
        if not 1 <= self.width <= self.min_words or min(self.bands, self.band_size) < 1:
            raise ValueError(
                "width must be from 1 to min_words, and bands must not be empty"
            )
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")

    @property
    def min_tokens(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.width + 1


def find_repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row per passage that duplicates a passage in a document with a lower id.

    Each row has ``doc_id``, ``text_hash``, the zero-based, half-open word range ``start`` to
    ``end``, the matching range in ``source_id``, and their ``similarity``. Passages may overlap.
    Matching is ASCII case-insensitive, and texts are never truncated. Once these passages are
    removed, no run of ``min_words`` words remains intact in two documents.

    Null texts, short texts and rows with a null id are skipped. Duplicates within a document are
    not reported, and rows that share an id count as one document. Other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = _deduplicate_texts(docs)
    span_key = F.struct("doc_id", "start", "end")
    leader = F.col("leader")
    sampled_spans = _build_signature_spans(
        texts.sample(HOT_KEY_SAMPLE_FRACTION, seed=0), config
    )
    with_leader = add_group_leader(
        _build_signature_spans(texts, config), "signature", span_key, sampled_spans
    )
    candidates = materialize(
        _merge_overlapping_spans(with_leader.filter(span_key != leader), "doc_id")
    )
    results = materialize(
        _verify_candidates(_assign_candidate_groups(candidates, config), texts, config)
    )

    runs = (
        results.select("doc_id", "text_hash", F.inline("unsettled"))
        .withColumn("start", F.col("starts")[0])
        .withColumn("end", F.col("start") + config.min_words)
    )
    duplicate_runs = (
        add_group_leader(
            runs, "signature", span_key, runs.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        )
        .filter(leader["doc_id"] < F.col("doc_id"))
        .withColumn("start", F.explode("starts"))
        .withColumn("end", F.col("start") + config.min_words)
    )
    exact_matches = _merge_overlapping_spans(
        duplicate_runs, "doc_id", "text_hash"
    ).withColumn("similarity", F.lit(1.0))
    followers = results.select("doc_id", "text_hash", F.inline("followers"))
    source = F.struct("source_id", "source_start", "source_end", "similarity")
    return (
        results.select("doc_id", "text_hash", F.inline("passages"))
        .unionByName(exact_matches)
        .unionByName(_compare_followers(followers, config))
        .groupBy("doc_id", "text_hash", "start", "end")
        .agg(F.min(source).alias("source"))
        .select("*", "source.*")
        .select("doc_id", "text_hash", *_PASSAGE.names)
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the given passages from ``text`` and add ``n_words_removed`` and ``passages``.

    Each passage is removed with its trailing whitespace; the rest of the text is unchanged. All
    rows are kept, including duplicates: null text stays null, and fully duplicated text becomes
    empty.
    """

    @F.arrow_udf("text string, removed long")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        edits = [
            (
                _remove_passages_from_text(texts[row : row + 1], row_spans)
                if row_spans
                else None
            )
            for row, row_spans in enumerate(spans.to_pylist())
        ]
        return pa.array(
            edits, pa.struct([("text", pa.string()), ("removed", pa.int64())])
        )

    matches_col = unique_column_name("found", docs)
    edit_col = unique_column_name("edit", docs)
    entry = F.struct(F.struct(*_PASSAGE.names).alias("passage"), "text_hash")
    matches_by_doc = passages.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(entry)).alias(matches_col)
    )
    text_matches = let(
        F.xxhash64("text"),
        lambda text_hash: F.filter(matches_col, lambda x: x["text_hash"] == text_hash),
    )
    output_columns = {
        "text": F.coalesce(F.col(edit_col)["text"], "text"),
        "n_words_removed": F.coalesce(F.col(edit_col)["removed"], F.lit(0)),
        "passages": F.coalesce(matches_col, F.array()),
    }
    return (
        join_annotations(docs, materialize(matches_by_doc))
        .withColumn(
            matches_col, F.when(F.col(matches_col).isNotNull(), text_matches["passage"])
        )
        .withColumn(
            edit_col,
            remove_spans(
                F.when(F.col(matches_col).isNotNull(), F.col("text")), matches_col
            ),
        )
        .withColumns(output_columns)
        .drop(matches_col, edit_col)
    )


def find_compact_windows(
    hashes: np.ndarray, lefts: np.ndarray, rights: np.ndarray, min_width: int
) -> np.ndarray:
    """Return the Cartesian tree nodes at least ``min_width`` wide for sorted, disjoint ranges.

    The result has three rows, left, centre and right (exclusive), and is sorted by centre. All
    trees are traversed together, level by level. Ties between equal hashes are broken by hashed
    position, which keeps the tree shallow for repetitive text.
    """
    position_hashes = np.arange(len(hashes) + 1, dtype=np.uint32) * np.uint32(_SCATTER)
    keys = position_hashes.astype(np.uint64)
    keys[:-1] |= hashes & ~_LOW_HALF
    nodes = [np.empty((3, 0), np.int64)]
    ranges = np.column_stack((lefts, rights))
    while len(ranges := ranges[ranges[:, 1] - ranges[:, 0] >= min_width]):
        lefts, rights = ranges.T
        min_keys = np.minimum.reduceat(keys[: rights[-1] + 1], ranges.ravel())[::2]
        centres = (min_keys.astype(np.uint32) * np.uint32(_GATHER)).astype(np.int64)
        nodes.append(np.stack((lefts, centres, rights)))
        ranges = np.column_stack((lefts, centres, centres + 1, rights)).reshape(-1, 2)
    windows = np.concatenate(nodes, axis=1)
    return windows[:, windows[1].argsort()]


def _compute_band_spans(
    tokens: np.ndarray,
    lefts: np.ndarray,
    rights: np.ndarray,
    band: int,
    config: PassageSearchConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return band signatures with the first and last start of their minimum-length subsequences."""
    length, intervals = config.min_tokens, []
    seeds = np.arange(config.band_size, dtype=np.uint64) + band * config.band_size + 1
    for multiplier in mix64(seeds * GOLDEN_RATIO_64) | 1:
        left, centre, right = find_compact_windows(
            tokens * multiplier, lefts, rights, length
        )
        first, last = np.maximum(left, centre - length + 1), np.minimum(
            centre, right - length
        )
        intervals.append((first, last, tokens[centre]))

    # Each hash function's intervals partition the start offsets, so intersecting them only
    # requires merging their boundaries.
    firsts = distinct(np.concatenate([first for first, _, _ in intervals]))
    lasts = distinct(np.concatenate([last for _, last, _ in intervals]))
    signatures = np.full(len(firsts), band, np.uint64)
    for first, _, min_tokens in intervals:
        signatures = mix64(
            signatures + min_tokens[first.searchsorted(firsts, "right") - 1]
        )
    is_boundary = np.ones(len(firsts) + 1, bool)
    is_boundary[1:-1] = (signatures[1:] != signatures[:-1]) | (
        firsts[1:] != lasts[:-1] + 1
    )
    is_boundary[firsts.searchsorted(lefts)] = True
    return (
        signatures[is_boundary[:-1]],
        firsts[is_boundary[:-1]],
        lasts[is_boundary[1:]],
    )


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id`` and ``text``, shuffling only rows whose id may be duplicated."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    duplicate_ids = materialize(
        texts.groupBy("doc_id").count().filter(F.col("count") > 1)
    )
    if not duplicate_ids.isEmpty():
        maybe_duplicates, unique_texts = split_by_bitmap_filter(
            texts, duplicate_ids, F.col("doc_id")
        )
        texts = unique_texts.union(materialize(maybe_duplicates.distinct()))
    return texts.dropna()


def _build_signature_spans(texts: DataFrame, config: PassageSearchConfig) -> DataFrame:
    def generate_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                tokenized = Words.of(batch["text"][chunk], CASE_FOLDING_TABLE)
                tokens = rolling_hashes(tokenized.hashes(), config.width)
                lefts = tokenized.bounds[:-1]
                rights = tokenized.bounds[1:] - config.width + 1
                for band in range(config.bands):
                    signatures, firsts, lasts = _compute_band_spans(
                        tokens, lefts, rights, band, config
                    )
                    doc_indices = lefts.searchsorted(firsts, "right") - 1
                    columns = {
                        "signature": signatures.view(np.int64),
                        "doc_id": batch["doc_id"][chunk].take(doc_indices),
                        "start": (firsts - lefts[doc_indices]).astype(np.int32),
                        "end": (lasts - lefts[doc_indices] + config.min_words).astype(
                            np.int32
                        ),
                    }
                    yield pa.record_batch(columns)

    return texts.mapInArrow(
        generate_spans, "signature long, doc_id long, start int, end int"
    )


def _assign_island_ids(ranges: DataFrame, *by: str) -> DataFrame:
    """Assign the same ``island`` id to transitively overlapping ranges (gaps and islands)."""
    window = Window.partitionBy(*by).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        ranges.withColumn(
            "opens", F.when(F.col("start") < prev_max_end, 0).otherwise(1)
        )
        .withColumn("island", F.sum("opens").over(window))
        .drop("opens")
    )


def _merge_overlapping_spans(spans: DataFrame, *by: str) -> DataFrame:
    """Merge a document's overlapping spans whose leaders are in the same source document."""
    return (
        _assign_island_ids(
            spans.withColumn("source_id", F.col("leader.doc_id")), *by, "source_id"
        )
        .groupBy(*by, "source_id", "island")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("leader.start").alias("source_start"),
            F.max("leader.end").alias("source_end"),
        )
        .drop("island")
    )


def _assign_candidate_groups(
    candidates: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Add the ``group`` and context range used to compare each candidate with other followers.

    Candidates with overlapping source ranges share a group, so an LSH bucket is never split across
    groups. If the leader changes mid-passage, the context range extends into neighbouring spans.
    """
    source_cols = ["source_id", "source_start", "source_end"]
    span_cols = ["doc_id", "start", "end"]
    leader_spans = candidates.select(source_cols).distinct().toDF(*span_cols)
    island_window = Window.partitionBy("doc_id", "island")
    ranges = materialize(
        _assign_island_ids(
            candidates.unionByName(leader_spans, allowMissingColumns=True), "doc_id"
        )
        .withColumns(
            {
                "first": F.min("start").over(island_window),
                "last": F.max("end").over(island_window),
            }
        )
        .drop("island"),
        within=candidates,
    )
    is_leader = F.col("source_id").isNull()
    groups = (
        ranges.filter(is_leader)
        .select(*span_cols, F.xxhash64("doc_id", "first"))
        .toDF(*source_cols, "group")
    )
    context_columns = {
        "context_start": F.greatest("first", F.col("start") - config.min_words),
        "context_end": F.least("last", F.col("end") + config.min_words),
    }
    return lookup_join(
        ranges.filter(~is_leader).withColumns(context_columns), groups, source_cols
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Join each text with its candidates' source excerpts and verify the matches."""

    @F.arrow_udf(_VERDICT)
    def verify_batch(doc_texts: pa.Array, candidate_lists: pa.Array) -> pa.Array:
        element_types = {
            "passages": _PASSAGE,
            "unsettled": _RUN,
            "followers": _FOLLOWER,
        }
        result_type = pa.struct(
            [(name, pa.list_(dtype)) for name, dtype in element_types.items()]
        )
        results = (
            pa.array(
                [_verify_text_candidates(text.as_py(), doc_candidates.as_py(), config)],
                result_type,
            )
            for text, doc_candidates in zip(doc_texts, candidate_lists, strict=True)
        )
        return pa.concat_arrays([pa.array([], result_type), *results])

    def attach_excerpts(source_words):
        def with_excerpt(span):
            length = span["source_end"] - span["source_start"]
            excerpt = F.array_join(
                F.slice(source_words, span["source_start"] + 1, length), " "
            )
            return span.withField("excerpt", excerpt.cast("binary"))

        return F.transform("spans", with_excerpt)

    referenced_ids = candidates.select(
        F.explode(F.array("doc_id", "source_id")).alias("doc_id")
    )
    referenced_texts = materialize(
        split_by_bitmap_filter(texts, referenced_ids, F.col("doc_id"))[0]
    )
    fields = (*_RANGES, "source_id", "group", "context_start", "context_end")
    spans = F.collect_list(F.struct(*fields)).alias("spans")
    spans_by_source = candidates.groupBy("doc_id", "source_id").agg(spans)
    # A span whose leader is in the same document has nothing to match, but still needs fingerprints.
    source_text = F.when(F.col("source_id") != F.col("doc_id"), F.col("text"))
    return (
        lookup_join(
            spans_by_source, referenced_texts.toDF("source_id", "text"), ["source_id"]
        )
        .select("doc_id", let(words(source_text), attach_excerpts).alias("quoted"))
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("quoted")).alias("quoted"))
        .join(referenced_texts, "doc_id")
        .withColumn("verdict", verify_batch(F.col("text").cast("binary"), "quoted"))
        .select("doc_id", F.xxhash64("text").alias("text_hash"), "verdict.*")
    )


def _verify_text_candidates(
    text: bytes, candidates: list[dict], config: PassageSearchConfig
) -> tuple[list, list, list]:
    """Return a text's verified passages, fingerprints of its intact runs, and follower spans."""
    tokenized = Words.of(
        pa.array([text, *(candidate["excerpt"] for candidate in candidates)]),
        CASE_FOLDING_TABLE,
    )
    tokens = rolling_hashes(tokenized.hashes(), config.width)
    overlap = config.width - 1
    (_, n_words), *excerpt_ranges = tokenized.by_text()
    passages = []
    removed_mask = np.zeros(n_words + 1, bool)
    is_candidate_start = np.zeros(n_words, bool)
    exact_spans = []
    for candidate, (first, end) in zip(candidates, excerpt_ranges, strict=True):
        # Clamp the range: the candidate may come from a longer text with the same id.
        start, stop = candidate["start"], min(candidate["end"], n_words)
        is_candidate_start[start : max(stop - config.min_words + 1, 0)] = True
        ranges = (start, stop - overlap), (first, end - overlap)
        source_offset = candidate["source_start"] - first
        for (lo, hi), (source_lo, source_hi), similarity in _find_similar_spans(
            tokens, *ranges, config
        ):
            source = (
                source_lo + source_offset,
                source_hi + source_offset + overlap,
                candidate["source_id"],
            )
            passages.append((lo, hi + overlap, *source, similarity))
            removed_mask[lo + 1 : hi + overlap + 1] = True
            if np.array_equal(tokens[lo:hi], tokens[source_lo:source_hi]):
                exact_spans.append((lo, hi + overlap))

    followers = []
    for candidate in candidates:
        start, stop = candidate["context_start"], min(candidate["context_end"], n_words)
        # Skip ranges inside an exact duplicate: anything they match also matches its source.
        if stop - start >= config.min_words and not any(
            lo <= start < stop <= hi for lo, hi in exact_spans
        ):
            excerpt = tokenized.buffer[
                tokenized.starts[start] : tokenized.ends[stop - 1]
            ]
            keep_mask = ~removed_mask[start + 1 : stop + 1]
            mask_bytes = keep_mask.tobytes() if keep_mask.any() else None
            followers.append((candidate["group"], start, stop, excerpt, mask_bytes))

    removed_cumsum = removed_mask.cumsum()
    starts = np.flatnonzero(is_candidate_start)
    starts = starts[removed_cumsum[starts] == removed_cumsum[starts + config.min_words]]
    starts_by_fingerprint: dict[int, list[int]] = {}
    if len(starts):
        fingerprints = tokens[starts + config.min_tokens - 1]
        for offset in range(0, config.min_tokens - 1, config.width):
            fingerprints = mix64(fingerprints) + tokens[starts + offset]
        for fingerprint, start in zip(
            fingerprints.view(np.int64).tolist(), starts.tolist()
        ):
            starts_by_fingerprint.setdefault(fingerprint, []).append(start)
    return passages, list(starts_by_fingerprint.items()), followers


def _compare_followers(followers: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Find passages that followers duplicate from earlier followers in the same group.

    Identical excerpts are deduplicated. The rest are hash-partitioned into tiles, and all pairs of
    tiles in a group are compared. ``kept`` is a mask of an excerpt's remaining words, or null if
    none remain.
    """

    def compare_tiles(table: pa.Table) -> pa.Table:
        row_type = pa.struct(
            [("doc_id", pa.int64()), ("text_hash", pa.int64()), *_PASSAGE]
        )
        return pa.Table.from_struct_array(
            pa.array(list(_find_tile_passages(table, config)), row_type)
        )

    span_key = F.struct("doc_id", "start", "end")
    leader = F.col("leader")
    keyed_followers = followers.withColumns(
        {
            "content": F.xxhash64("group", "excerpt"),
            "is_open": F.col("kept").isNotNull(),
        }
    )
    keys = keyed_followers.drop("group", "excerpt", "kept")
    with_leader = add_group_leader(
        keys, "content", span_key, keys.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    )
    duplicates = materialize(
        with_leader.filter(leader["doc_id"] < F.col("doc_id")), within=followers
    )
    maybe_duplicates, non_duplicates = split_by_bitmap_filter(
        keyed_followers, duplicates, F.col("doc_id")
    )
    deduplicated = non_duplicates.unionByName(
        maybe_duplicates.join(duplicates, ["doc_id", "content"], "left_anti")
    )

    group_stats = materialize(
        deduplicated.groupBy("group")
        .agg(
            F.ceil(F.sum(F.col("end") - F.col("start")) / _TILE_WORDS).alias("tiles"),
            F.min("doc_id").alias("earliest"),
            F.max(F.when(F.col("is_open"), F.col("doc_id"))).alias("last_open"),
        )
        .filter(F.col("earliest") < F.col("last_open"))
        .drop("earliest"),
        within=followers,
    )
    near_duplicates = (
        lookup_join(deduplicated, group_stats, ["group"])
        .filter(F.col("doc_id") <= F.col("last_open"))
        .withColumn("tile", F.pmod(F.xxhash64(span_key), "tiles"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumns(
            {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
        )
        .select("doc_id", "text_hash", *_FOLLOWER.names, "tile", "low", "high")
        .groupBy("group", "low", "high")
        .applyInArrow(compare_tiles, f"doc_id long, text_hash long, {_PASSAGE_COLUMNS}")
    )
    source_columns = {
        "source_id": leader["doc_id"],
        "source_start": leader["start"],
        "source_end": leader["end"],
        "similarity": F.lit(1.0),
    }
    return near_duplicates.union(
        duplicates.filter("is_open")
        .withColumns(source_columns)
        .select(near_duplicates.columns)
    )


def _find_tile_passages(
    table: pa.Table, config: PassageSearchConfig
) -> Iterator[tuple]:
    """Yield verified duplicate passages among followers within one tile or across two tiles."""
    table = table.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "end", "text_hash")]
    )
    index = ExcerptIndex(table, config.width, config.min_tokens, config.min_similarity)
    doc_ids, text_hashes, starts, masks = (
        table[name].to_pylist() for name in ("doc_id", "text_hash", "start", "kept")
    )

    def to_word_range(row: int, token_range: tuple[int, int]) -> tuple[int, int]:
        offset = starts[row] - index.span(row)[0]
        return token_range[0] + offset, token_range[1] + offset + config.width - 1

    for row in index.suspects():
        if masks[row] is None:
            continue
        keep_mask = np.frombuffer(masks[row], bool).copy()
        for query_range, source_row in index.proposals(row, keep_mask):
            matches = _find_similar_spans(
                index.tokens, query_range, index.span(source_row), config
            )
            for span, source_span, similarity in matches:
                start, end = to_word_range(row, span)
                if (
                    span_mask := keep_mask[start - starts[row] : end - starts[row]]
                ).any():
                    span_mask[:] = False
                    source_fields = (
                        *to_word_range(source_row, source_span),
                        doc_ids[source_row],
                    )
                    yield doc_ids[row], text_hashes[
                        row
                    ], start, end, *source_fields, similarity


def _find_similar_spans(
    tokens: np.ndarray,
    query: tuple[int, int],
    source: tuple[int, int],
    config: PassageSearchConfig,
) -> Iterator[tuple[tuple[int, int], tuple[int, int], float]]:
    """Trim two ranges to their shared tokens and split at gaps until they meet ``min_similarity``.

    Splits never fall inside an exact match, so every exact match of at least the minimum length is
    contained in one of the resulting spans.
    """
    stack = [(query, source)]
    while stack:
        ranges = stack.pop()
        if min(end - first for first, end in ranges) < config.min_tokens:
            continue
        sequences = [tokens[first:end] for first, end in ranges]
        common = np.intersect1d(*map(distinct, sequences), assume_unique=True)
        if not len(common):
            continue
        match_positions = [
            first
            + np.flatnonzero(
                common.take(common.searchsorted(values), mode="clip") == values
            )
            for (first, _), values in zip(ranges, sequences, strict=True)
        ]
        trimmed = [
            (int(positions[0]), int(positions[-1]) + 1) for positions in match_positions
        ]
        too_few_matches = (
            min(map(len, match_positions)) < config.min_similarity * config.min_tokens
        )
        if (
            too_few_matches
            or min(end - first for first, end in trimmed) < config.min_tokens
        ):
            continue
        union = distinct(np.concatenate([tokens[first:end] for first, end in trimmed]))
        if (similarity := len(common) / len(union)) >= config.min_similarity:
            yield *trimmed, similarity
            continue
        split_side = int(
            np.argmax([np.diff(positions).max() for positions in match_positions])
        )
        gaps = np.diff(match_positions[split_side])
        widest_gaps = np.flatnonzero(gaps == gaps.max())
        left, right = match_positions[split_side][widest_gaps[len(widest_gaps) // 2] :][
            :2
        ].tolist()
        for subrange in (
            (trimmed[split_side][0], left + 1),
            (right, trimmed[split_side][1]),
        ):
            stack.append(
                (trimmed[0], subrange) if split_side else (subrange, trimmed[1])
            )


def _remove_passages_from_text(text: pa.Array, passages: list[dict]) -> tuple[str, int]:
    text_bytes = np.frombuffer(text.cast(pa.binary())[0].as_py(), np.uint8)
    boundaries = np.concatenate(([0], Words.of(text).starts - 1, [len(text_bytes)]))
    keep_mask = np.ones(len(boundaries) - 1, bool)
    for passage in passages:
        keep_mask[passage["start"] + 1 : passage["end"] + 1] = False
    kept_bytes = text_bytes[np.repeat(keep_mask, np.diff(boundaries))]
    return kept_bytes.tobytes().decode(errors="replace"), int(
        np.count_nonzero(~keep_mask)
    )
