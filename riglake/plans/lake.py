"""Queries that build and maintain the sample lake."""

from pyspark.sql import DataFrame, SparkSession

from riglake.lake.landing import land_new_sessions, reland_sessions, verify_landing
from riglake.lake.layered import LayeredLake
from riglake.lake.upload_reports import (
    profile_csv_errors,
    describe_folders,
    compute_upload_delays,
)
from riglake.plans.inputs import InputData, Inputs
from riglake.samples.summaries import build_session_list


def create_lake_tables(spark: SparkSession, data: InputData) -> DataFrame:
    """Create and populate the three session-partitioned sample tables, and list them with their sizes."""
    inputs = Inputs(spark, data)
    lake = inputs.empty_session_lake()
    lake.put_sessions(inputs.samples)
    return lake.describe()


def raw_session_folders(spark: SparkSession, data: InputData) -> DataFrame:
    """List each upload folder with the naming rules it matches and the expected files it contains."""
    return describe_folders(Inputs(spark, data).uploads.listing)


def upload_delay_daily(spark: SparkSession, data: InputData) -> DataFrame:
    """Report upload latency per capture day, including the number of sessions that arrived over a day late."""
    return compute_upload_delays(Inputs(spark, data).uploads.listing)


def upload_csv_damage(spark: SparkSession, data: InputData) -> DataFrame:
    """Report lines with too few or too many fields, and values loaded as null, per uploaded sample file."""
    return profile_csv_errors(Inputs(spark, data).uploads)


def list_sessions(spark: SparkSession, data: InputData) -> DataFrame:
    """List the sessions with tracker samples, newest first; empty if the tracker table does not exist yet."""
    return build_session_list(Inputs(spark, data).tracked_sessions)


def reland_changed_sessions(spark: SparkSession, data: InputData) -> DataFrame:
    """Refresh a lake from the upload area, and report which sessions were replaced, added or kept."""
    inputs = Inputs(spark, data)
    lake = inputs.empty_daily_lake()
    lake.put_sessions(inputs.samples)
    return reland_sessions(lake, inputs.uploads)


def compact_lake_by_day(spark: SparkSession, data: InputData) -> DataFrame:
    """Compact the sample tables by capture day, and summarize each written partition."""
    inputs = Inputs(spark, data)
    lake = inputs.empty_daily_lake()
    lake.compact(inputs.samples)
    return lake.daily_inventory()


def verify_landed_uploads(spark: SparkSession, data: InputData) -> DataFrame:
    """Reconcile a lake row by row with the upload area. Without a live lake, first load the uploads into a new one."""
    inputs = Inputs(spark, data)
    lake = inputs.sources.lake
    if lake is None:
        lake = LayeredLake(inputs.empty_daily_lake(), read_archive=inputs.table)
        land_new_sessions(lake, inputs.uploads)
    return verify_landing(lake, inputs.uploads)
