"""Detect documents that contain an exact or approximate match of a benchmark item.

Every item-sized sliding window of words in a document is a candidate match. Windows are hashed with the CGK
embedding and looked up in an index of item signatures, and each hit is verified by exact edit distance. A window is
pruned before embedding only if it shares too few word trigrams with the benchmark to meet the distance threshold.

The item index is broadcast, so the search does not shuffle document text and passages shared by many documents do
not cause skew. A large benchmark is broadcast one partition at a time, and its hits are joined back to the documents.
"""

import functools
import pickle
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from riglake.llm.arrays import (
    HashIndex,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    iter_text_slices,
)
from riglake.llm.cgk import WindowHash, substring_distance
from riglake.llm.runtime import prepare, sanitize_utf8
from riglake.llm.words import hash_ngrams, hash_alphanumeric_tokens
from riglake.operators.rows import union_all
from riglake.scratch import Workspace, materialize

_NGRAM_SIZE = 3
# Embedding distortion is quadratic in the edit distance, so longer items are indexed as equal-length segments.
# If the full item matches within the error rate, at least one of its segments does too.
_MAX_WINDOW_SIZE = 64
_WINDOW_BATCH_SIZE = 20_000
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("partial", pa.bool_()), ("edits", pa.int32())])
)
_LEAKS_DDL = "array<struct<item_id: bigint, partial: boolean, edits: int>>"
_CHUNK_BYTES = 1 << 18
_HITS_COLUMN = "_benchmark_hits"


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and search settings for contamination detection.

    Words are case-insensitive alphanumeric tokens. A match allows at most ``error_percent`` insertions, deletions
    and substitutions per 100 words of the item. Items shorter than ``min_words`` are skipped because they would
    match by chance. Item lines with at least ``line_words`` words are also indexed separately, since documents may
    quote only part of an item and line deduplication may remove some of its lines.

    ``recall`` applies to matches at the maximum allowed edit distance; exact matches are always found. Tasks index
    the benchmark in partitions of about ``index_chars`` characters. Each partition's index is broadcast, used for
    one scan of the documents, and released before the next.
    """

    error_percent: int = 20
    min_words: int = 5
    line_words: int = 10
    recall: float = 0.99
    index_chars: int = 8_000_000

    def __post_init__(self) -> None:
        if not (
            0 <= self.error_percent <= 50
            and 0 < self.recall <= 1
            and self.min_words > 0
        ):
            raise ValueError(
                "error_percent must be 0 to 50, recall above 0 and at most 1, and min_words positive"
            )

    def edits(self, words: int) -> int:
        return words * self.error_percent // 100


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of the benchmark items found in ``text``.

    Each leak holds the ``item_id`` and minimum ``edits``, and is ``partial`` if only a line of the item matched.

    Rows are evaluated independently. Null or empty text is never flagged, and an empty benchmark flags nothing.
    Benchmark items are deduplicated. Existing columns with the same names as the output columns are overwritten.
    """
    searched_df, leaks = _detect_leaks(docs, benchmark, config)
    return searched_df.withColumns(
        {"contaminated": size(leaks) > 0, "leaks": leaks}
    ).drop(_HITS_COLUMN)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    searched_df, leaks = _detect_leaks(docs, benchmark, config)
    return searched_df.filter(size(leaks) == 0).drop(_HITS_COLUMN)


def _detect_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, Column]:
    """Return the documents, possibly with a temporary ``_HITS_COLUMN``, and a column expression for their leaks.

    Hits for all but the last benchmark partition are materialized, keyed by text hash. The last partition is
    searched lazily when the result is read, so a single-partition benchmark needs no join.
    """
    spark = prepare(benchmark.sparkSession)
    hit_dfs = []
    digest = unhex(sha2(sanitize_utf8(), 256))
    with Workspace(spark) as workspace:
        indexes_df = workspace.materialize(_build_serialized_indexes(benchmark, config))
        partition_ids = sorted(
            part for (part,) in indexes_df.filter("start = 0").select("part").collect()
        )
        if not partition_ids:
            return docs, array().cast(_LEAKS_DDL)
        for part in partition_ids[:-1]:
            index = _broadcast_index(indexes_df, part)
            try:
                hits_df = docs.select(
                    digest.alias("digest"), explode(_search_index(index)).alias("leak")
                )
                hit_dfs.append(workspace.materialize(hits_df))
            finally:
                index.destroy()
        leaks = _search_index(_broadcast_index(indexes_df, partition_ids[-1]))
        if hit_dfs:
            leaks_by_digest_df = (
                union_all(hit_dfs)
                .groupBy("digest")
                .agg(collect_set("leak").alias("leaks"))
            )
            prior_hits_df = materialize(leaks_by_digest_df).select(
                struct("digest", "leaks").alias(_HITS_COLUMN)
            )
            docs = docs.join(
                prior_hits_df, digest == col(_HITS_COLUMN)["digest"], "left"
            )
            leaks = concat(leaks, coalesce(col(_HITS_COLUMN)["leaks"], array()))
    return docs, sort_array(leaks)


def _build_serialized_indexes(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Build one index per benchmark partition on the executors, serialized as chunks of compressed bytes."""
    items_df = benchmark.select(
        col("item_id").cast("bigint"), sanitize_utf8().alias("text")
    ).distinct()
    num_partitions = (
        items_df.agg(F.sum(length("text"))).first()[0] or 0
    ) // config.index_chars + 1

    def build_index(partition_items: pa.Table) -> pa.Table:
        packed = zlib.compress(
            pickle.dumps(_ItemIndex(partition_items, config), pickle.HIGHEST_PROTOCOL),
            1,
        )
        part = partition_items["part"][0].as_py()
        offsets = range(0, len(packed), _CHUNK_BYTES)
        return pa.Table.from_pylist(
            [
                {
                    "part": part,
                    "start": start,
                    "chunk": packed[start : start + _CHUNK_BYTES],
                }
                for start in offsets
            ]
        )

    bucketed_df = items_df.withColumn(
        "part", pmod(xxhash64("item_id", "text"), lit(num_partitions))
    )
    return (
        bucketed_df.repartition(num_partitions, "part")
        .groupBy("part")
        .applyInArrow(build_index, "part long, start long, chunk binary")
    )


@dataclass(frozen=True)
class _SerializedIndex:
    """Wrapper that unpickles to an ``_ItemIndex``, so a broadcast deserializes it once per Python worker."""

    packed: bytes

    def __reduce__(self) -> tuple:
        return _deserialize_index, (self.packed,)


def _deserialize_index(packed: bytes) -> "_ItemIndex":
    return pickle.loads(zlib.decompress(packed))


def _broadcast_index(indexes_df: DataFrame, part: int) -> Broadcast:
    chunks = sorted(
        indexes_df.filter(col("part") == part).select("start", "chunk").collect()
    )
    return indexes_df.sparkSession.sparkContext.broadcast(
        _SerializedIndex(b"".join(chunk for _, chunk in chunks))
    )


def _search_index(index: Broadcast) -> Column:
    @arrow_udf(_LEAKS_DDL)
    def find_leaks(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                leaks
                for batch in iter_text_slices(texts, 1 << 22)
                for leaks in index.value.search(batch)
            ],
            _LEAKS_ARROW_TYPE,
        )

    return find_leaks(sanitize_utf8())


_window_hash = functools.cache(WindowHash.reaching)


class _SizeClass:
    """Signature index for items, or item segments, of similar length that share one window size."""

    def __init__(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        config: MatchConfig,
    ):
        self.size = int(lengths.min())
        self.edits = config.edits(int(lengths.max()))
        self._hash = _window_hash(config.recall, self.size, self.edits)
        ngram_positions = concat_ranges(
            starts, np.full(len(starts), max(self.size - _NGRAM_SIZE + 1, 0))
        )
        self._grams = HashIndex(
            np.unique(hash_ngrams(words, _NGRAM_SIZE)[ngram_positions])
        )
        signatures = np.concatenate(list(self._hash.signatures(words, starts)))
        order = np.argsort(signatures)
        self._signatures = HashIndex(signatures[order])
        self._starts = starts[order % len(starts)]

    def collisions(
        self, words: np.ndarray, ngram_positions: np.ndarray, grams: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of (window start in ``words``, item segment start) pairs that share a signature."""
        starts = self._possible_starts(
            ngram_positions[self._grams.find(grams)[0]], len(words) - self.size
        )
        for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = starts[offset : offset + _WINDOW_BATCH_SIZE]
            signatures = np.concatenate(list(self._hash.signatures(words, batch)))
            hits, first_indices = self._signatures.find(signatures)
            counts = (
                np.searchsorted(self._signatures.keys, signatures[hits], "right")
                - first_indices
            )
            pairs = np.unique(
                np.repeat(batch[hits % len(batch)], counts) << 32
                | self._starts[concat_ranges(first_indices, counts)]
            )
            yield np.column_stack(np.divmod(pairs, 1 << 32))

    def _possible_starts(self, hit_positions: np.ndarray, max_start: int) -> np.ndarray:
        """Return window starts followed by enough trigram hits to match. Each edit changes at most three trigrams."""
        min_hits = self.size - _NGRAM_SIZE + 1 - _NGRAM_SIZE * self.edits
        if min_hits <= 0:
            return np.arange(max_start + 1)
        min_starts = np.maximum(
            hit_positions[min_hits - 1 :] + _NGRAM_SIZE - self.size - self.edits, 0
        )
        return np.unique(
            concat_ranges(
                min_starts,
                np.maximum(hit_positions[: len(min_starts)] - min_starts + 1, 0),
            )
        )


class _ItemIndex:
    def __init__(self, items: pa.Table, config: MatchConfig):
        item_texts = items["text"].combine_chunks()
        item_lines = pc.split_pattern(item_texts, "\n")
        lines = item_lines.flatten()
        parent_indices = item_lines.value_parent_indices().to_numpy()
        line_mask = (hash_alphanumeric_tokens(lines).counts >= config.line_words) & (
            item_lines.value_lengths().to_numpy()[parent_indices] > 1
        )
        ids = items["item_id"].to_pylist()
        self._matching = config
        # Index sufficiently long lines of multi-line items as additional items.
        self._names = [(item_id, False) for item_id in ids] + [
            (ids[idx], True) for idx in parent_indices[line_mask]
        ]
        self._words, counts = hash_alphanumeric_tokens(
            pa.concat_arrays([item_texts, lines.filter(line_mask)])
        )
        self._bounds = counts_to_offsets(counts)
        self._grams = HashIndex(np.unique(hash_ngrams(self._words, _NGRAM_SIZE)))

        segment_counts = np.where(
            counts >= config.min_words, -(-counts // _MAX_WINDOW_SIZE), 0
        )
        item_idx = counts_to_group_ids(segment_counts)
        segment_idx = concat_ranges(np.zeros_like(segment_counts), segment_counts)
        starts, stops = (
            self._bounds[item_idx] + idx * counts[item_idx] // segment_counts[item_idx]
            for idx in (segment_idx, segment_idx + 1)
        )
        size_buckets = np.floor(np.log(stops - starts) / np.log(1.2))
        self._classes = [
            _SizeClass(
                self._words,
                starts[size_buckets == bucket],
                (stops - starts)[size_buckets == bucket],
                config,
            )
            for bucket in np.unique(size_buckets)
        ]

    def search(self, texts: pa.Array) -> list[list[tuple[int, bool, int]]]:
        hashes, counts = hash_alphanumeric_tokens(texts)
        # Pad each text so that windows cannot extend into the next one.
        offsets = counts_to_offsets(counts + _MAX_WINDOW_SIZE)
        matches_by_text = [defaultdict(list) for _ in range(len(texts))]
        words = np.zeros(offsets[-1], np.uint64)
        words[concat_ranges(offsets[:-1], counts)] = hashes
        for (text_idx, item_idx), passages in self._passages(words, offsets).items():
            pattern = self._words[
                self._bounds[item_idx] : self._bounds[item_idx + 1]
            ].tolist()
            edits = min(
                substring_distance(pattern, words[start:stop].tolist())
                for start, stop in _merge_passages(passages)
            )
            if edits <= self._matching.edits(len(pattern)):
                item_id, is_partial = self._names[item_idx]
                matches_by_text[text_idx][item_id].append((is_partial, edits))
        return [
            [(item_id, *min(matches)) for item_id, matches in by_item.items()]
            for by_item in matches_by_text
        ]

    def _passages(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], list[tuple[int, int]]]:
        """Map each (text, item) pair with a signature collision to the word ranges that could contain the full item."""
        grams = hash_ngrams(words, _NGRAM_SIZE)
        passages = defaultdict(list)
        hit_positions = self._grams.find(grams)[0]
        for size_class in self._classes:
            for collisions in size_class.collisions(
                words, hit_positions, grams[hit_positions]
            ):
                window_starts, segment_starts = collisions.T
                item_indices = (
                    np.searchsorted(self._bounds, segment_starts, "right") - 1
                )
                lengths = np.diff(self._bounds)[item_indices]
                text_indices = np.searchsorted(offsets, window_starts, "right") - 1
                aligned_starts = window_starts - (
                    segment_starts - self._bounds[item_indices]
                )
                margin = size_class.size + self._matching.edits(lengths)
                starts = np.maximum(aligned_starts - margin, offsets[text_indices])
                stops = np.minimum(
                    aligned_starts + lengths + margin, offsets[text_indices + 1]
                )
                for text_idx, item_idx, start, stop in np.column_stack(
                    [text_indices, item_indices, starts, stops]
                ).tolist():
                    passages[text_idx, item_idx].append((start, stop))
        return passages


def _merge_passages(passages: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, stop in sorted(passages):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged
