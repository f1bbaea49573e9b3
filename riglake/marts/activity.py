"""Daily rollups of the session fact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when, zeroifnull

from riglake.functions.numbers import fraction_where, sum_or_zero

OPERATOR_DAY_KEYS = (
    "session_date",
    "operator",
    "full_name",
    "site_id",
    "rig_id",
    "hourly_cost",
)
RIG_DAY_KEYS = ("session_date", "station_id")


def activity_measures() -> list[Column]:
    """Return the aggregates shared by all daily rollups. Hours with an unknown outcome do not count as accepted."""
    failed = col("failed")
    hours = col("raw_hours")
    return [
        count("*").alias("sessions_count"),
        F.sum(hours).alias("raw_hours"),
        F.sum(when(~failed, hours).otherwise(0.0)).alias("accepted_hours_proxy"),
        fraction_where(failed).alias("failed_rate"),
        fraction_where(
            col("upload_success") | (col("upload_status") == "success")
        ).alias("upload_success_rate"),
    ]


def labor_cost() -> Column:
    """Return the labor cost per row, treating a null hourly rate as zero."""
    return col("raw_hours") * zeroifnull(col("hourly_cost").cast("double"))


def operator_days(fact: DataFrame, *extra_measures: Column) -> DataFrame:
    """Aggregate activity and labor cost per operator and day, without deduplicating fact rows."""
    cost = F.sum(labor_cost()).alias("labor_cost_proxy")
    return fact.groupBy(*OPERATOR_DAY_KEYS).agg(
        *activity_measures(), cost, *extra_measures
    )


def aggregate_daily_rig_activity(fact: DataFrame) -> DataFrame:
    """Aggregate activity per rig and day, without deduplicating fact rows."""
    return fact.groupBy(*RIG_DAY_KEYS).agg(*activity_measures())


def compute_fanout_overcount(fact: DataFrame) -> DataFrame:
    """Compute, per day, how much join fan-out in the fact inflates the rollups' session counts and hours."""
    rows_per_session = col("count")
    hours = col("raw_hours")
    return (
        fact.groupBy("session_id", "session_date", "raw_hours")
        .count()
        .groupBy("session_date")
        .agg(
            F.sum(rows_per_session).alias("fact_rows"),
            count("*").alias("sessions"),
            count_if(rows_per_session > 1).alias("inflated_sessions"),
            sum_or_zero(hours * rows_per_session).alias("reported_hours"),
            sum_or_zero(hours).alias("true_hours"),
            avg(rows_per_session).alias("overcount_factor"),
        )
    )
