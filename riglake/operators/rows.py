"""Common DataFrame operators: unions, deduplication, joins and single evaluation of expensive columns."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    col,
    count,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame], *, pad: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``pad``, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=pad), dfs)


def union_tagged(dfs: Mapping[object, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, prepending a column ``tag_col`` that holds each DataFrame's mapping key."""
    return union_all(
        df.select(lit(label).alias(tag_col), "*") for label, df in dfs.items()
    )


def explode_variants(variants: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator for ``select`` that expands each input row to one row per variant in a single pass."""
    structs = (
        struct(*(expr.alias(name) for name, expr in variant.items()))
        for variant in variants
    )
    return inline(array(*structs))


def explode_matching_labels(conditions: Mapping[object, Column]) -> Column:
    """Return a generator for ``select`` that emits one row per label whose condition is true."""
    return explode(
        array_compact(array(*(when(cond, label) for label, cond in conditions.items())))
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order.

    Spark plans this as a group limit before and after the shuffle. Each task shuffles one row per key, so
    hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per key.

    Spark broadcasts the lookup if it is small at runtime, and otherwise splits skewed partitions across
    tasks. Splitting requires both sides to come directly from a shuffle. That is not the case for a lookup
    that was just aggregated on the join key, so the lookup is rebalanced first.
    """
    return df.join(lookup_df.hint("rebalance"), list(keys), how)


def prevent_broadcast(df: DataFrame, *, hashed: bool = False) -> DataFrame:
    """Hint a sort-merge join or, with ``hashed``, a shuffle hash join that uses ``df`` as the build side.

    Spark's size estimate is unreliable for rows converted from JSON values. It assumes 2 KB per variant,
    and so concludes that the conversion has made the rows about 100 times smaller.
    """
    return df.hint("shuffle_hash" if hashed else "merge")


def join_large(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    hash_left: bool = False,
) -> DataFrame:
    """Join two large DataFrames without broadcasting either.

    With ``hash_left``, use a shuffle hash join: each task holds its left partition in memory and neither side
    is sorted. This is suitable when the left side is much smaller and not skewed.
    """
    if hash_left:
        return prevent_broadcast(left, hashed=True).join(right, list(keys), how)
    return left.join(prevent_broadcast(right), list(keys), how)


def _null_safe_conditions(
    left_alias: str, right_alias: str, keys: Sequence[str]
) -> list[Column]:
    """Build null-safe equality conditions for joining two aliased DataFrames."""
    return [
        col(f"{left_alias}.{key}").eqNullSafe(col(f"{right_alias}.{key}"))
        for key in keys
    ]


def null_safe_semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key appears in ``other_df``, treating nulls as equal."""
    return df.alias("rows").join(
        other_df.alias("wanted"),
        _null_safe_conditions("rows", "wanted", keys),
        "left_semi",
    )


def null_safe_anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not appear in ``other_df``, treating nulls as equal."""
    return df.alias("rows").join(
        other_df.alias("other"),
        _null_safe_conditions("rows", "other", keys),
        "left_anti",
    )


def with_lookup_column(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], col_name: str
) -> DataFrame:
    """Add a column from ``lookup_df`` (one row per key) with a null-safe left join. Unmatched rows get null."""
    joined_df = df.alias("rows").join(
        lookup_df.alias("lookup"), _null_safe_conditions("rows", "lookup", keys), "left"
    )
    return joined_df.select("rows.*", f"lookup.{col_name}")


def with_computed_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated only once per row.

    With ``withColumn``, Catalyst inlines the expression into every downstream filter that references it,
    which would re-parse a document for each condition. It does not push filters through a generator.
    """
    return df.select("*", explode(array(expr)).alias(col_name))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation, which needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def symmetric_difference(
    old_df: DataFrame, new_df: DataFrame, flag_col: str
) -> DataFrame:
    """Return the rows found in only one of two sets. ``flag_col`` is true for the rows from ``old_df``."""
    union_df = union_tagged({True: old_df, False: new_df}, flag_col)
    counts_df = union_df.groupBy(*old_df.columns).agg(
        bool_and(flag_col).alias(flag_col), count("*").alias("_sides")
    )
    return counts_df.where("_sides = 1").drop("_sides")


def null_safe_isin(col_name: str, values: Collection[object]) -> Column:
    """Build a null-safe IN predicate over a small set of values that can be pushed down to the scan."""
    return col(col_name).isin([v for v in values if v is not None]) | (
        isnull(col_name) & (None in values)
    )
