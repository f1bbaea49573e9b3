"""Bin-pack document pieces into as few training sequences as possible, using an island-model genetic algorithm.

Pieces are sorted by length and assigned to shards round-robin, so each shard has a bounded size and the same length
distribution as the corpus. Each shard is evolved on several islands, with one Spark group per island. Between
epochs, a shuffle migrates each island's best packing to the next island in a ring topology.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from riglake.llm.arrays import flatten_lists, build_list_array
from riglake.llm.genetic import Island
from riglake.llm.runtime import prepare
from riglake.operators.numbering import with_row_number
from riglake.scratch import Workspace
from riglake.session import get_task_slots

_INDIVIDUAL_SCHEMA = "shard bigint, island int, elite boolean, bins int, evenness double, packing array<int>"


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = 2048,
    shard_pieces: int = 8192,
    islands: int = 3,
    epochs: int = 3,
    population: int = 4,
    children: int = 24,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, such that no sequence exceeds ``capacity``.

    Pieces need a ``length`` between 1 and ``capacity``; all others get nulls. Each row, including duplicates, is
    assigned exactly once, with ties broken by the other columns. Existing output columns are overwritten. In each of
    the ``epochs``, each of the ``islands`` generates ``children`` packings and keeps the best ``population``.
    """
    length = col("row.length")
    needs_packing = coalesce(length.between(1, capacity - 1), lit(False))
    with Workspace(prepare(pieces.sparkSession)) as workspace:
        materialized_pieces = workspace.materialize(
            pieces.select(struct("*").alias("row"))
        )
        num_shards = max(
            -(-materialized_pieces.filter(needs_packing).count() // shard_pieces), 1
        )
        numbered_pieces = with_row_number(
            materialized_pieces,
            [~needs_packing, length.desc(), xxhash64("row")],
            "number",
        )

    shard_lengths = (
        numbered_pieces.filter(needs_packing)
        .groupBy(((col("number") - 1) % num_shards).alias("shard"))
        .agg(
            sort_array(collect_list(length.cast("bigint")), asc=False).alias("lengths")
        )
        .withColumn("island", explode(sequence(lit(0), lit(islands - 1))))
    )
    island_inputs = shard_lengths.withColumn("packing", lit(None).cast("array<int>"))
    for epoch in range(epochs):
        evolved = _evolve_islands(island_inputs, capacity, population, children, epoch)
        target_islands = when(
            col("elite"), array("island", (col("island") + 1) % islands)
        ).otherwise(array("island"))
        migrated = evolved.select(
            "shard", explode(target_islands).alias("island"), "packing"
        )
        island_inputs = shard_lengths.unionByName(migrated, allowMissingColumns=True)

    assignments = (
        evolved.filter("elite")
        .groupBy("shard")
        .agg(min_by("packing", struct("bins", "evenness", "island")).alias("packing"))
        .select("shard", posexplode("packing").alias("item", "bin"))
        .select(
            *((col(name) * num_shards + col("shard") + 1) for name in ("item", "bin"))
        )
        .toDF("number", "first")
    )
    # A sequence's id is the row number of its first piece. A full-capacity piece gets its own sequence.
    offset = F.sum(length).over(Window.partitionBy("first").orderBy("number")) - length
    has_valid_length = length.between(1, capacity)
    return (
        numbered_pieces.join(assignments, "number", "left")
        .withColumn("first", coalesce("first", "number"))
        .withColumn("before", offset)
        .select(
            col("row")
            .withField("sequence_id", when(has_valid_length, col("first")))
            .withField("offset", when(has_valid_length, col("before")))
            .alias("row")
        )
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _evolve_islands(
    island_inputs: DataFrame, capacity: int, population: int, children: int, epoch: int
) -> DataFrame:
    """Run one epoch on every island. Seeds derive from shard, island and epoch, so task retries are deterministic."""

    def evolve(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        lengths = flatten_lists(group["lengths"].drop_null())[0]
        parents = flatten_lists(group["packing"].drop_null())[0].reshape(
            -1, len(lengths)
        )
        island = Island(lengths, capacity, [*(part.as_py() for part in key), epoch])
        packings = island.evolve(list(parents), population, children)
        bin_counts, evenness = zip(*map(island.cost, packings))
        return pa.table(
            {
                "shard": pa.repeat(key[0], len(packings)),
                "island": pa.repeat(key[1], len(packings)),
                "elite": np.arange(len(packings)) == 0,
                "bins": pa.array(bin_counts, pa.int32()),
                "evenness": pa.array(evenness),
                "packing": build_list_array(
                    np.concatenate(packings).astype(np.int32),
                    np.full(len(packings), len(lengths)),
                ),
            }
        )

    # The data is small but CPU-intensive, so set an explicit partition count to prevent AQE from coalescing.
    repartitioned = island_inputs.repartition(
        2 * get_task_slots(island_inputs.sparkSession), "shard", "island"
    )
    return repartitioned.groupBy("shard", "island").applyInArrow(
        evolve, _INDIVIDUAL_SCHEMA
    )
