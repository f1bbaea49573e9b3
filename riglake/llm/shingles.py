"""Build each document's word shingle set, keeping only shingles shared with other documents, rarest first.

One row per shingle would shuffle several times the corpus size. Instead, documents are hash-partitioned into chunks.
Each chunk sends one packed message of its distinct shingles to each hash bucket, and the bucket responds with the
frequencies of those that occur more than once. A shingle found in a billion documents is thus sent once per chunk,
and the many shingles that occur only once cost four bytes each and need no response.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from riglake.llm.arrays import (
    HashIndex,
    counts_to_offsets,
    distinct_per_group,
    flatten_lists,
    build_list_array,
    counts_to_group_ids,
    concat_ranges,
    find_run_boundaries,
    iter_text_slices,
)
from riglake.llm.runtime import prepare, sanitize_utf8
from riglake.llm.words import hash_ngrams, hash_whitespace_tokens

# Elements pack the quantized log frequency in the high bits and the shingle hash in the low bits to sort rarest first.
HASH_BITS = 56
STEPS_PER_DOUBLING = 3

_CHUNK_BYTES = 6 << 20


def build_shingle_sets(
    docs: DataFrame, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Return each row's ``doc`` key, the ``size`` and ``digest`` of its shingle set, and its ``shared`` elements.

    ``shared`` is null if less than ``threshold_pct`` percent of the set is shared, as the set cannot then be similar
    to any other. Frequencies are counted on truncated hashes; a collision can only overestimate a frequency, so it
    causes no false negatives.
    """
    spark = prepare(docs.sparkSession)
    texts = docs.select("doc", sanitize_utf8().alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_chunks = (
        max(
            total_bytes // _CHUNK_BYTES,
            min(2 * num_partitions, 16 * total_bytes // _CHUNK_BYTES),
        )
        + 1
    )

    def build_requests(chunk: pa.Table) -> pa.Table:
        keys = np.concatenate(
            [
                _build_bucket_keys(_sets(batch, shingle_size)[0], num_chunks)
                for batch in iter_text_slices(chunk["text"].combine_chunks())
            ]
        )
        keys.sort()
        bounds = find_run_boundaries(keys)
        keys = keys[bounds[:-1]]
        return _build_messages(keys >> 32, chunk["part"][0], keys, np.diff(bounds))

    def summarize_sets(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("sender")
        low_bits, counts = flatten_lists(responses["keys"])
        keys = np.repeat(responses["sender"].to_numpy(), counts).view(
            np.uint64
        ) << 32 | low_bits.view(np.uint32)
        unused_bits = 32 - num_chunks.bit_length()
        shared_index = HashIndex(keys << unused_bits)
        levels = flatten_lists(responses["values"])[0].astype(np.uint64)
        summaries = []
        for batch in iter_text_slices(chunk["text"].combine_chunks()):
            hashes, sizes = _sets(batch, shingle_size)
            hash_indices, key_indices = shared_index.find(
                _build_bucket_keys(hashes, num_chunks) << unused_bits
            )
            elements = levels[key_indices] << HASH_BITS | hashes[hash_indices] >> (
                64 - HASH_BITS
            )
            summaries.append(
                _described(
                    hashes,
                    sizes,
                    elements.view(np.int64),
                    counts_to_group_ids(sizes)[hash_indices],
                    threshold_pct,
                )
            )
        return pa.concat_tables(summaries).add_column(0, "doc", chunk["doc"])

    message_schema = "part bigint, sender bigint, keys array<int>, values array<int>"
    chunks = texts.withColumn(
        "part", pmod(xxhash64("doc"), lit(num_chunks))
    ).repartition(min(num_partitions, num_chunks), "part")
    responses = (
        chunks.groupBy("part")
        .applyInArrow(build_requests, message_schema)
        .groupBy("part")
        .applyInArrow(_compute_frequency_levels, message_schema)
    )
    schema = StructType(
        [
            texts.schema["doc"],
            *StructType.fromDDL("size bigint, digest binary, shared array<bigint>"),
        ]
    )
    return (
        chunks.groupBy("part")
        .cogroup(responses.groupBy("part"))
        .applyInArrow(summarize_sets, schema)
    )


def _sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Non-empty text shorter than a shingle yields one shingle."""
    hashes, counts = hash_whitespace_tokens(texts)
    starts = counts_to_offsets(counts)[:-1]
    sizes = np.where(counts >= shingle_size, counts - shingle_size + 1, counts > 0)
    ngrams = hash_ngrams(
        np.concatenate([hashes, np.zeros(shingle_size, np.uint64)]), shingle_size
    )
    for i in np.flatnonzero((counts > 0) & (counts < shingle_size)):
        ngrams[starts[i]] = xxhash.xxh64_intdigest(
            hashes[starts[i] : starts[i] + counts[i]]
        )
    return distinct_per_group(ngrams[concat_ranges(starts, sizes)], sizes)


def _build_bucket_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Pack each hash's bucket id and its low 32 bits into a 64-bit key."""
    return ((hashes >> 32) * num_buckets >> 32 << 32) | hashes & 0xFFFFFFFF


def _build_messages(
    receivers: np.ndarray, sender: pa.Scalar, keys: np.ndarray, values: np.ndarray
) -> pa.Table:
    """Pack consecutive keys and values with the same receiver into one row."""
    bounds = find_run_boundaries(receivers)
    return pa.table(
        {
            "part": receivers[bounds[:-1]].astype(np.int64),
            "sender": pa.repeat(sender, len(bounds) - 1),
            "keys": build_list_array(
                keys.astype(np.uint32).view(np.int32), np.diff(bounds)
            ),
            "values": build_list_array(values.astype(np.int32), np.diff(bounds)),
        }
    )


def _compute_frequency_levels(bucket: pa.Table) -> pa.Table:
    """Build a response for each chunk with the frequency levels of its shingles that occur in multiple documents."""
    keys, counts = flatten_lists(bucket["keys"])
    # Sorting keys packed with their indices is much faster than argsort.
    packed_keys = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    order = packed_keys & 0xFFFFFFFF
    bounds = find_run_boundaries(packed_keys >> 32)
    frequencies = np.empty(len(keys), np.int64)
    frequencies[order] = np.repeat(
        np.diff(counts_to_offsets(flatten_lists(bucket["values"])[0][order])[bounds]),
        np.diff(bounds),
    )
    shared_indices = np.flatnonzero(frequencies > 1)
    levels = np.log2(frequencies[shared_indices]) * STEPS_PER_DOUBLING
    return _build_messages(
        np.repeat(bucket["sender"].to_numpy(), counts)[shared_indices],
        bucket["part"][0],
        keys[shared_indices],
        levels,
    )


def _described(
    hashes: np.ndarray,
    sizes: np.ndarray,
    elements: np.ndarray,
    doc_indices: np.ndarray,
    threshold_pct: int,
) -> pa.Table:
    counts = np.bincount(doc_indices, minlength=len(sizes))
    is_candidate = (100 * counts >= threshold_pct * sizes) & (sizes > 0)
    shared = build_list_array(
        *distinct_per_group(elements[is_candidate[doc_indices]], counts[is_candidate])
    )
    starts = counts_to_offsets(sizes)[:-1][is_candidate]
    digests = [
        xxhash.xxh128_digest(hashes[start : start + size])
        for start, size in zip(starts, sizes[is_candidate])
    ]
    indices = pa.array(np.cumsum(is_candidate) - 1, mask=~is_candidate)
    return pa.table(
        {
            "size": sizes,
            "digest": pa.array(digests, pa.binary()).take(indices),
            "shared": shared.take(indices),
        }
    )
