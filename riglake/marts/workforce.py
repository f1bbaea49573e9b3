"""Operator and site reports. Unlike the daily rollups, these count each session exactly once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping,
    lag,
    rank,
    trunc,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from riglake.functions.numbers import sum_or_zero
from riglake.functions.text import format_year_month
from riglake.marts.activity import labor_cost
from riglake.marts.fact import with_one_operator
from riglake.marts.rigs import merge_capture_blocks

# Maps each rollup level to the grouping column it adds, ordered from coarsest to finest.
COST_LEVELS = {
    "currency": "currency",
    "site": "site_id",
    "month": "month",
    "shift": "shift",
}


def audit_operator_names(sessions: DataFrame, operators: DataFrame) -> DataFrame:
    """Report the number of matching staff records, sessions and hours for each operator name in the feeds."""
    spelling_totals = sessions.groupBy("operator").agg(
        count("*").alias("sessions"), F.sum("raw_hours").alias("hours")
    )
    name_totals = spelling_totals.groupBy(upper("operator").alias("operator_key")).agg(
        F.sum("sessions").alias("sessions"),
        F.sum("hours").alias("raw_hours"),
        count("operator").alias("spellings"),
    )
    staff_counts = operators.groupBy(upper("username").alias("operator_key")).count()
    matches = zeroifnull("count")
    return name_totals.join(staff_counts, "operator_key", "left").select(
        "operator_key",
        matches.alias("matches"),
        when(matches == 0, "unmatched")
        .when(matches == 1, "matched")
        .otherwise("ambiguous")
        .alias("match_state"),
        "sessions",
        "raw_hours",
        "spellings",
    )


def aggregate_cost_by_site_and_shift(
    sessions: DataFrame, operators: DataFrame
) -> DataFrame:
    """Aggregate hours and labour cost with month, site and currency subtotals, never summing across currencies."""
    group_cols = list(COST_LEVELS.values())
    level_labels = [
        when(grouping(column) == 0, level)
        for level, column in reversed(COST_LEVELS.items())
    ]
    totals = (
        with_one_operator(sessions, operators)
        .withColumn("month", format_year_month("session_date"))
        .groupingSets(
            [group_cols[:depth] for depth in range(1, len(group_cols) + 1)], *group_cols
        )
        .agg(
            coalesce(*level_labels).alias("level"),
            count("*").alias("sessions"),
            sum_or_zero("raw_hours").alias("raw_hours"),
            sum_or_zero(when(~col("failed"), col("raw_hours"))).alias("accepted_hours"),
            sum_or_zero(labor_cost()).alias("labor_cost"),
        )
    )
    return totals.select(
        "level",
        *(column for column in totals.columns if column != "level"),
        try_divide("labor_cost", "accepted_hours").alias("cost_per_accepted_hour"),
    )


def rank_operators_by_month(sessions: DataFrame, operators: DataFrame) -> DataFrame:
    """Rank each site's operators by accepted sessions per month, with the month-over-month change.

    Both windows run over monthly aggregates, so their size is bounded by the number of operators and months.
    """
    monthly_totals = (
        with_one_operator(sessions, operators)
        .dropna(subset=["operator_id", "session_date"])
        .groupBy(
            trunc("session_date", "month").alias("first_day"), "operator_id", "site_id"
        )
        .agg(count("*").alias("sessions"), count_if(~col("failed")).alias("accepted"))
    )
    site_month_window = Window.partitionBy("first_day", "site_id").orderBy(
        desc("accepted")
    )
    operator_window = Window.partitionBy("operator_id").orderBy("first_day")
    worked_last_month = lag("first_day").over(operator_window) == add_months(
        "first_day", -1
    )
    return monthly_totals.select(
        format_year_month("first_day").alias("month"),
        "operator_id",
        "site_id",
        "sessions",
        "accepted",
        rank().over(site_month_window).alias("site_rank"),
        when(
            worked_last_month, col("accepted") - lag("accepted").over(operator_window)
        ).alias("accepted_change"),
    )


def find_double_bookings(stop_reports: DataFrame) -> DataFrame:
    """Find intervals where captures under the same operator name overlap. The rollups double-count these hours.

    Adjacent and zero-length captures do not overlap and are not merged.
    """
    captures = stop_reports.filter(F.round(col("duration_s") * 1000) > 0).withColumn(
        "operator_key", upper("operator_code")
    )
    return (
        merge_capture_blocks(captures, "operator_key", max_break_ms=-1)
        .withColumn("excess_ms", col("booked_ms") - col("busy_ms"))
        .filter(col("excess_ms") > 0)
        .drop("busy_ms")
    )
