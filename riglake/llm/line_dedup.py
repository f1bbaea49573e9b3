"""Deduplicate runs of consecutive lines across a corpus, keeping the first occurrence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    inline,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

from riglake.llm.suffix_array import find_repeated_runs
from riglake.operators.rows import join_lookup, union_all
from riglake.scratch import Workspace, materialize


def remove_repeated_lines(
    docs: DataFrame, *, min_chars: int = 50, min_lines: int = 1, min_docs: int = 20
) -> DataFrame:
    """Remove duplicate runs of lines from ``text``, and add ``removed_runs`` and the ``removed_lines`` count.

    Text is split on line feeds and lines are compared exactly. A maximal run is removed if the same lines also start
    earlier in the same document or in one with a smaller ``doc_id``, and it has at least ``min_lines`` lines and
    ``min_chars`` characters; shorter runs may repeat by chance. Non-blank lines found in at least ``min_docs``
    documents are treated as boilerplate and are exempt from ``min_chars``. The first occurrence of a line is always
    kept. ``removed_runs`` contains zero-based ``start`` (inclusive) and ``end`` (exclusive) line numbers.

    All rows are returned, and null or empty texts are unchanged. Rows with the same id and text are treated as one
    document and get the same result. Null ids sort first, and different texts with the same id are ordered by hash.
    Existing output columns are overwritten.
    """
    row = (
        col("row")
        .withField("removed_runs", col("runs"))
        .withField("removed_lines", col("removed_lines"))
    )
    return (
        _rewrite_documents(docs, min_chars, min_lines, min_docs)
        .select(row.alias("row"))
        .select("row.*")
    )


def deduplicate_lines(
    docs: DataFrame, *, min_chars: int = 50, min_lines: int = 1, min_docs: int = 20
) -> DataFrame:
    """Deduplicate like ``remove_repeated_lines``, but keep the input schema and drop rows left blank by the removal."""
    rewritten = _rewrite_documents(docs, min_chars, min_lines, min_docs)
    return rewritten.filter(
        (col("removed_lines") == 0) | col("row.text").rlike(r"\S")
    ).select("row.*")


def _find_common_lines(
    sequences: DataFrame, symbols: DataFrame, min_docs: int
) -> DataFrame:
    """Return the ``doc`` and position (``place``) of every line that occurs in at least ``min_docs`` documents."""
    doc_counts = (
        sequences.select(explode(array_distinct("ids")).alias("symbol"))
        .groupBy("symbol")
        .count()
    )
    return join_lookup(
        symbols, doc_counts.filter(col("count") >= min_docs), ["symbol"], "left_semi"
    ).drop("symbol")


def _runs_to_positions(runs: Column | str) -> Column:
    return flatten(transform(runs, lambda run: sequence(run.start, run.end - 1)))


def _positions_to_runs(positions: str) -> Column:
    """Group ascending positions into runs of consecutive values."""
    next_positions = transform(positions, lambda position: position + 1)
    starts = array_except(positions, next_positions)
    ends = array_except(next_positions, positions)
    return zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )


def _rewrite_documents(
    docs: DataFrame, min_chars: int, min_lines: int, min_docs: int
) -> DataFrame:
    doc_key = struct("doc_id", xxhash64("text").alias("content")).alias("doc")
    with Workspace(docs.sparkSession) as workspace:
        line_hashes = transform(split("text", "\n"), lambda line: unhex(md5(line)))
        sequences = workspace.materialize(
            docs.select(doc_key, line_hashes.alias("ids")).distinct()
        )
        symbols = sequences.select("doc", posexplode("ids").alias("place", "symbol"))
        runs = find_repeated_runs(symbols)
        common_lines = materialize(_find_common_lines(sequences, symbols, min_docs))
    runs = runs.filter(col("end") - col("start") >= min_lines).select(
        "doc", struct("start", "end").alias("run")
    )
    duplicates_by_doc = (
        union_all([runs, common_lines], pad=True)
        .groupBy("doc")
        .agg(
            sort_array(collect_list("run")).alias("runs"),
            sort_array(collect_list("place")).alias("common"),
        )
    )

    lines = col("lines")
    long_runs = F.filter(
        "runs",
        lambda run: length(
            array_join(F.slice(lines, run.start + 1, run.end - run.start), "")
        )
        >= min_chars,
    )
    common_in_short_runs = array_except(
        array_intersect("common", _runs_to_positions("runs")),
        _runs_to_positions("long_runs"),
    )
    common_runs = F.filter(
        _positions_to_runs("common"), lambda run: run.end - run.start >= min_lines
    )
    removed_positions = _runs_to_positions("runs")
    retained_lines = transform(
        array_except(sequence(lit(0), size(lines) - 1), removed_positions),
        lambda position: lines[position],
    )
    result = struct(
        col("row").withField("text", array_join("kept", "\n")).alias("row"),
        "runs",
        coalesce(array_size(lines) - array_size("kept"), lit(0)).alias("removed_lines"),
    )
    # The hash join shuffles the texts once and avoids sorting them. The final generator (inline) prevents
    # Catalyst from re-evaluating the rewrite in every downstream filter.
    return (
        docs.select(doc_key, struct("*").alias("row"))
        .join(duplicates_by_doc.hint("shuffle_hash"), "doc", "left")
        .withColumn("lines", split("row.text", "\n"))
        .withColumn("long_runs", long_runs)
        .withColumn(
            "common",
            F.filter(
                common_in_short_runs, lambda position: lines[position].rlike(r"\S")
            ),
        )
        .withColumn(
            "runs", coalesce(sort_array(concat("long_runs", common_runs)), array())
        )
        .withColumn("kept", retained_lines)
        .select(inline(array(result)))
    )
