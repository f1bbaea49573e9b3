"""Reports on the upload area: folder contents, upload delays and data quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, count, count_if, get, size, to_date

from riglake.functions.names import (
    parse_capture_start,
    is_listable_folder,
    is_valid_session_folder,
)
from riglake.functions.numbers import minutes_between, sum_columns
from riglake.operators.rows import union_tagged
from riglake.schemas import (
    GRIPPER_TABLES,
    METADATA_FILE,
    SAMPLE_TABLES,
    TRACKER_TABLE,
    sample_file,
)
from riglake.sources.sample_csv import NULL_MARKERS, split_fields, typed_fields
from riglake.sources.uploads import Uploads

# A session that takes longer than this to arrive has missed the next day's reports.
LATE_AFTER_MIN = 24 * 60

_EXPECTED_FILES = {
    "has_tracker": sample_file(TRACKER_TABLE),
    "has_pince1": sample_file(GRIPPER_TABLES[0]),
    "has_pince2": sample_file(GRIPPER_TABLES[1]),
    "has_metadata": METADATA_FILE,
}


def describe_folders(listing_df: DataFrame) -> DataFrame:
    """Return one row per upload folder, flagging the naming rules it meets and the expected files it contains."""
    folder = F.col("session_dir")
    file_name = F.col("file_name")
    return listing_df.groupBy("session_dir").agg(
        is_valid_session_folder(folder).alias("landable"),
        is_listable_folder(folder).alias("browsable"),
        *(
            bool_or(file_name.eqNullSafe(expected)).alias(flag)
            for flag, expected in _EXPECTED_FILES.items()
        ),
        count(file_name).alias("file_count"),
    )


def compute_upload_delays(listing_df: DataFrame) -> DataFrame:
    """Aggregate delays by capture date, in minutes from the start time in a session's name to its last upload."""
    delay = F.col("delay_min")
    return (
        listing_df.groupBy("session_dir")
        .agg(
            F.max("uploaded_at").alias("complete_at"),
            parse_capture_start(F.col("session_dir")).alias("started_at"),
        )
        .withColumn("delay_min", minutes_between("started_at", "complete_at"))
        .filter(delay.isNotNull())
        .groupBy(to_date("started_at").alias("capture_date"))
        .agg(
            count("*").alias("sessions"),
            count_if(delay > LATE_AFTER_MIN).alias("late_sessions"),
            avg(delay).alias("mean_delay_min"),
            F.max(delay).alias("max_delay_min"),
        )
    )


def profile_csv_errors(uploads: Uploads) -> DataFrame:
    """Count the CSV errors that ingestion silently ignores, for each uploaded sample file with data lines.

    Short and long lines have too few or too many fields. ``spoiled_values`` counts non-null inputs that parse to null.
    """

    def validate_lines(table: str) -> DataFrame:
        parsed_cols = typed_fields(table)
        error_flags = (
            col.isNull() & ~get("fields", i).isin(*NULL_MARKERS)
            for i, col in enumerate(parsed_cols)
        )
        return split_fields(uploads.lines(uploads.sample_files([table])), table).select(
            F.col("session_dir").alias("session_id"),
            (size("fields") - len(parsed_cols)).alias("surplus"),
            sum_columns(
                flag.eqNullSafe(True).cast("int") for flag in error_flags
            ).alias("spoiled"),
        )

    return (
        union_tagged(
            {table: validate_lines(table) for table in SAMPLE_TABLES}, "table_name"
        )
        .groupBy("table_name", "session_id")
        .agg(
            count("*").alias("lines"),
            count_if(F.col("surplus") < 0).alias("short_lines"),
            count_if(F.col("surplus") > 0).alias("long_lines"),
            count_if(F.col("spoiled") > 0).alias("spoiled_lines"),
            F.sum("spoiled").alias("spoiled_values"),
        )
    )
