"""Staff record history as a type 2 slowly changing dimension (SCD).

Staging keeps only the latest version of a record, so the rollups apply the current rate to all past days. The
extracts still contain the earlier versions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lag,
    lead,
    row_number,
    struct,
    to_date,
)

from riglake.feeds.staging import OPERATORS, filter_valid_documents
from riglake.functions.numbers import sum_or_zero
from riglake.functions.text import format_year_month
from riglake.marts.fact import with_one_operator


def build_operator_versions(operator_docs: DataFrame) -> DataFrame:
    """Build the SCD type 2 operator dimension, with one row per ``version`` of a record, numbered from 1.

    ``valid_from`` is the load time of the first extract containing the version. ``valid_to`` is the next
    version's ``valid_from``, or null for the current version.
    """
    tracked_columns = [field.column for field in OPERATORS.fields]
    operator_window = Window.partitionBy(OPERATORS.key).orderBy("loaded_at")
    return (
        filter_valid_documents(OPERATORS.clean(operator_docs))
        .withColumn(
            "is_repeat",
            struct(*tracked_columns).eqNullSafe(
                lag(struct(*tracked_columns)).over(operator_window)
            ),
        )
        .filter(~col("is_repeat"))
        .select(
            OPERATORS.key,
            row_number().over(operator_window).alias("version"),
            *tracked_columns,
            col("loaded_at").alias("valid_from"),
            lead("loaded_at").over(operator_window).alias("valid_to"),
        )
    )


def restate_costs(sessions: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute labor cost at both historical and current rates, per month, operator and historical currency.

    A version is effective from the day it was first seen; the first version also covers all earlier days.
    Each session is counted once, and sessions are pre-aggregated by day before the point-in-time join.
    """
    day = col("session_date")
    hours = col("raw_hours")
    daily_totals = (
        with_one_operator(sessions, versions.filter(isnull("valid_to")))
        .dropna(subset="session_date")
        .withColumnsRenamed(
            {"hourly_cost": "current_rate", "currency": "current_currency"}
        )
        .groupBy("operator_id", day, "current_rate", "current_currency")
        .agg(count("*").alias("sessions"), sum_or_zero(hours).alias("raw_hours"))
    )
    has_started = (col("version") == 1) | (day >= to_date("valid_from"))
    has_not_expired = isnull("valid_to") | (day < to_date("valid_to"))
    return (
        daily_totals.join(versions, "operator_id")
        .filter(has_started & has_not_expired)
        .groupBy(
            format_year_month(day).alias("month"),
            "operator_id",
            "currency",
            "current_currency",
        )
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum(hours).alias("raw_hours"),
            sum_or_zero(hours * col("hourly_cost").cast("double")).alias("cost_then"),
            sum_or_zero(hours * col("current_rate").cast("double")).alias(
                "cost_at_current_rate"
            ),
        )
    )
