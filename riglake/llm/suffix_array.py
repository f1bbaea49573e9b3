"""Find repeated symbol sequences across documents with a distributed suffix array.

The array is built by prefix doubling with discarding (Dementiev et al., "Better External Memory Suffix Array
Construction"), using joins and aggregations over one row per suffix. A suffix is keyed by ``doc`` and ``place``.
Its ``rank`` is the number of smaller suffixes, so equal suffixes share a rank and splitting a group does not
invalidate other ranks. Equal suffixes are only counted, never collected.

A symbol that occurs only once cannot be part of a repeat, so it is dropped and suffixes end just before it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)

from riglake.llm.runtime import prepare
from riglake.operators.rows import join_lookup, union_all
from riglake.scratch import Workspace, materialize

_END_SENTINEL = -1


def find_repeated_runs(
    symbols: DataFrame, *, doublings: int = 2, block_ranks: int = 1024
) -> DataFrame:
    """Return ``doc, start, end`` for each maximal run of symbols that also starts at an earlier (``doc``, ``place``).

    ``symbols`` must have one ``symbol`` per ``doc`` and ``place``, with consecutive ``place`` values. ``end`` is
    exclusive. A run may overlap its earlier occurrence. The tuning parameters do not affect the result: each pass
    doubles the prefix length ``doublings`` times, and common-prefix intervals are resolved in blocks of
    ``block_ranks`` ranks.
    """
    with Workspace(prepare(symbols.sparkSession)) as workspace:
        initial_ranks, num_suffixes = workspace.counted(_compute_initial_ranks(symbols))
        suffixes = _sort_suffixes(workspace, initial_ranks, num_suffixes, 2**doublings)
        leaves = workspace.materialize(_deduplicate_suffixes(suffixes))
        lcp = workspace.materialize(
            _compute_lcp(workspace, leaves, initial_ranks, 2**doublings)
        )
        matches = union_all(
            _compute_longest_matches(workspace, leaves, lcp, num_suffixes, block_ranks)
        )

        # A suffix's first occurrence repeats only its longest match with an earlier suffix; duplicates repeat in full.
        first_occurrences = leaves.select(
            "rank", struct("doc", "place").alias("first")
        ).join(matches, "rank", "left")
        repeat_length = when(
            struct("doc", "place") == col("first"), col("matched")
        ).otherwise(col("length"))
        return materialize(
            join_lookup(suffixes, first_occurrences, ["rank"])
            .filter(repeat_length > 0)
            .groupBy("doc", (col("place") + repeat_length).alias("end"))
            .agg(F.min("place").alias("start"))
            .select("doc", "start", "end")
        )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_offsets(groups: DataFrame, band: Column) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``size`` within each ``rank``, ordered by band and ``key``.

    The sum is computed within each band and then across band totals, so it scales to any number of groups per rank.
    """

    def exclusive_sum(order_col: str, *partition_cols: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("size")

    banded = groups.withColumn("band", band).repartition("rank", "band")
    band_totals = banded.groupBy("rank", "band").agg(F.sum("size").alias("size"))
    band_offsets = band_totals.select(
        "rank", "band", exclusive_sum("band", "rank").alias("start")
    )
    return (
        banded.withColumn("inside", exclusive_sum("key", "rank", "band"))
        .join(band_offsets, ["rank", "band"])
        .select("rank", "key", "size", (col("start") + col("inside")).alias("offset"))
    )


def _compute_initial_ranks(symbols: DataFrame) -> DataFrame:
    """Rank suffixes by their first symbol.

    ``size`` is the number of suffixes sharing the rank, ``length`` is the number of symbols compared, and ``parted``
    is the prefix length at which the rank was still tied with the previous rank.
    """
    keyed = symbols.withColumnRenamed("symbol", "key")
    groups = (
        keyed.groupBy("key")
        .agg(count("*").alias("size"))
        .filter("size > 1")
        .withColumn("rank", lit(0))
    )
    return join_lookup(
        keyed,
        _with_offsets(
            groups, pmod(F.hash("key"), lit(_get_shuffle_partitions(symbols)))
        ),
        ["key"],
    ).select(
        "doc",
        "place",
        col("offset").alias("rank"),
        "size",
        lit(1).alias("length"),
        lit(0).alias("parted"),
    )


def _sort_suffixes(
    workspace: Workspace,
    initial_ranks: DataFrame,
    num_suffixes: int,
    growth_factor: int,
) -> DataFrame:
    """Multiply the prefix length by ``growth_factor`` until every suffix has a unique rank or is fully compared."""

    def is_tied_at(prefix_length: int) -> Column:
        return (col("size") > 1) & (col("length") == prefix_length)

    resolved, current, prefix_length, num_tied = [], initial_ranks, 1, num_suffixes
    while num_tied:
        suffixes = union_all([*resolved, current]).filter(
            is_tied_at(prefix_length) | (col("place") >= prefix_length)
        )
        # The sort key holds the ranks of the following segments, up to the end of the suffix.
        key, length = [], col("length")
        for offset in range(
            prefix_length, growth_factor * prefix_length, prefix_length
        ):
            lookahead = (
                Window.partitionBy("doc").orderBy("place").rangeBetween(offset, offset)
            )
            can_extend = length == offset
            key.append(
                coalesce(
                    when(can_extend, F.max("rank").over(lookahead)), lit(_END_SENTINEL)
                ).alias(f"rank_{len(key)}")
            )
            length = when(
                can_extend, offset + zeroifnull(F.max("length").over(lookahead))
            ).otherwise(length)
        keyed = suffixes.withColumns(
            {"tied": is_tied_at(prefix_length), "key": struct(*key), "length": length}
        ).filter("tied")
        groups = keyed.groupBy("rank", "key").agg(count("*").alias("size"))
        offsets = _with_offsets(
            groups,
            floor(
                col("key.rank_0") / (num_suffixes / _get_shuffle_partitions(suffixes))
            ),
        )
        refined = join_lookup(keyed.drop("size"), offsets, ["rank", "key"]).select(
            "doc",
            "place",
            (col("rank") + col("offset")).alias("rank"),
            "size",
            "length",
            when(col("offset") > 0, prefix_length)
            .otherwise(col("parted"))
            .alias("parted"),
        )
        resolved.append(current.filter(~is_tied_at(prefix_length)))
        prefix_length *= growth_factor
        current, num_tied = workspace.counted(refined, is_tied_at(prefix_length))
    return union_all([*resolved, current])


def _deduplicate_suffixes(suffixes: DataFrame) -> DataFrame:
    """Build the suffix array by keeping each rank's first occurrence in corpus order."""
    first = F.min(struct("doc", "place", "size", "parted")).alias("first")
    return suffixes.groupBy("rank").agg(first).select("rank", "first.*")


def _compute_lcp(
    workspace: Workspace,
    leaves: DataFrame,
    initial_ranks: DataFrame,
    growth_factor: int,
) -> DataFrame:
    """Compute ``depth``, the longest common prefix (LCP) length of each rank and its predecessor, where nonzero.

    Neighbouring pairs at consecutive positions in the same two documents all mismatch at the same position. Only
    the last pair in each series is compared, and only between the prefix lengths before and after its tie was broken.
    """
    predecessors = leaves.select(
        (col("rank") + col("size")).alias("rank"),
        col("doc").alias("other"),
        col("place").alias("other_place"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc").orderBy("other", "shift", "place")
    )
    series_keys = ["doc", "other", "shift", "series"]
    neighbours = workspace.materialize(
        leaves.filter("parted > 0")
        .join(predecessors, "rank")
        .withColumn("shift", col("other_place") - col("place"))
        .select(
            "rank",
            "doc",
            "place",
            "parted",
            "other",
            "shift",
            (col("place") - row_number).alias("series"),
        )
    )
    last_pairs = neighbours.groupBy(*series_keys).agg(
        F.max("place").alias("last"), max_by("parted", "place").alias("parted")
    )
    search_range = sequence(
        col("last") + col("parted"), col("last") + growth_factor * col("parted") - 1
    )
    symbols = initial_ranks.select("doc", "place", "rank")
    first_mismatches = (
        last_pairs.select(*series_keys, explode(search_range).alias("place"))
        .withColumn("other_place", col("place") + col("shift"))
        .join(symbols.toDF("doc", "place", "here"), ["doc", "place"], "left")
        .join(
            symbols.toDF("other", "other_place", "there"),
            ["other", "other_place"],
            "left",
        )
        .filter(coalesce(col("here") != col("there"), lit(True)))
        .groupBy(*series_keys)
        .agg(F.min("place").alias("end"))
    )
    return neighbours.join(first_mismatches, series_keys).select(
        "rank", (col("end") - col("place")).alias("depth")
    )


def _compute_longest_matches(
    workspace: Workspace,
    leaves: DataFrame,
    lcp: DataFrame,
    num_suffixes: int,
    block_ranks: int,
) -> Iterator[DataFrame]:
    """Compute ``matched``, the length of each rank's longest match with a suffix that starts earlier.

    This is the depth of the deepest LCP interval in which it is not the earliest suffix. Each block resolves what it
    can locally. The few ranks whose intervals cross a block boundary carry over to the next pass, with larger blocks.
    """
    unresolved = (
        leaves.withColumn("next", col("rank") + col("size"))
        .join(lcp.toDF("rank", "before"), "rank", "left")
        .join(lcp.toDF("next", "after"), "next", "left")
        .select("rank", "doc", "place", "before", "after", lit(0).alias("matched"))
        .fillna(0, ["before", "after"])
        .filter("before > 0 OR after > 0")
    )
    block_size = block_ranks
    while True:
        corpus_order = F.row_number().over(
            Window.partitionBy("block").orderBy("doc", "place")
        )
        blocks = unresolved.withColumn(
            "block", floor(col("rank") / block_size)
        ).withColumn("age", corpus_order)
        result = workspace.materialize(
            blocks.groupBy("block").applyInArrow(
                _resolve_block_matches, unresolved.schema
            )
        )
        yield result.filter("matched > 0").select("rank", "matched")
        if block_size >= num_suffixes:
            return
        unresolved = result.filter("matched = 0 AND (before > 0 OR after > 0)")
        block_size = block_size * block_ranks


@dataclass(slots=True)
class _Leaf:
    age: int
    before: int
    after: int
    matched: int = 0


def _resolve_block_matches(block: pa.Table) -> pa.Table:
    """Resolve longest matches within one block.

    Of two adjacent suffixes, the later one in the corpus is resolved and removed from further comparison once their
    LCP is at least as long as its LCP with its other neighbour.
    """
    block = block.sort_by("rank")
    leaves = [
        _Leaf(*row)
        for row in zip(
            *(block[name].to_numpy().tolist() for name in ("age", "before", "after"))
        )
    ]
    stack: list[_Leaf] = []
    for right in leaves:
        while stack and (lcp := right.before):
            left = stack[-1]
            if left.age > right.age and left.before <= lcp:
                left.matched, right.before = lcp, left.before
            elif right.age > left.age and right.after <= lcp:
                right.matched, left.after, right = lcp, right.after, left
            else:
                break
            stack.pop()
        stack.append(right)
    length_cols = ("before", "after", "matched")
    updated = {
        name: pa.array([getattr(leaf, name) for leaf in leaves], pa.int32())
        for name in length_cols
    }
    return pa.table({name: block[name] for name in ("rank", "doc", "place")} | updated)
