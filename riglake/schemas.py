"""Table names and fixed schemas for the data produced by the rigs and back-office systems."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TRACKER_TABLE = "tracker_positions"
GRIPPER_TABLES = ("pince1_data", "pince2_data")
SAMPLE_TABLES = (TRACKER_TABLE, *GRIPPER_TABLES)

TRACKER_NUMBERS = (1, 2, 3)
AXES = ("x", "y", "z")
QUATERNION = ("qw", "qx", "qy", "qz")
POSE = (*AXES, *QUATERNION)

METADATA_FILE = "metadata.json"

# Storage layers in order of promotion.
LAYERS = ("inbox", "bronze", "silver", "gold")


def pose_column(tracker_number: int, component: str) -> str:
    """Return the wide-format column name for one component of a tracker's pose."""
    return f"tracker_{tracker_number}_{component}"


def position_columns(tracker_number: int) -> list[str]:
    """Return the names of a tracker's x, y and z columns."""
    return [pose_column(tracker_number, axis) for axis in AXES]


def sample_file(table: str) -> str:
    """Return the name of the uploaded source file for a sample table."""
    return f"{table}.csv"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TIME_FIELDS = {
    "timestamp_text": StringType(),
    "time_seconds": DoubleType(),
    "timestamp_ns": LongType(),
}

TRACKER_FILE_SCHEMA = _build_schema(
    **_TIME_FIELDS,
    frame_number=IntegerType(),
    **{
        pose_column(number, component): DoubleType()
        for number in TRACKER_NUMBERS
        for component in POSE
    },
)
GRIPPER_FILE_SCHEMA = _build_schema(
    **_TIME_FIELDS,
    t_ms=LongType(),
    pince_id=StringType(),
    sw=StringType(),
    ouverture_mm=DoubleType(),
    angle_deg=DoubleType(),
)

# CSV schema for each table, in file column order. The table adds session_id, derived from the folder name.
FILE_SCHEMAS = {
    TRACKER_TABLE: TRACKER_FILE_SCHEMA,
    **dict.fromkeys(GRIPPER_TABLES, GRIPPER_FILE_SCHEMA),
}
SAMPLE_SCHEMAS = {
    table: StructType([StructField("session_id", StringType()), *schema.fields])
    for table, schema in FILE_SCHEMAS.items()
}

UPLOADS_SCHEMA = _build_schema(
    session_dir=StringType(),
    file_name=StringType(),
    uploaded_at=TimestampType(),
    file_text=StringType(),
)
LAYER_FILES_SCHEMA = _build_schema(
    file_path=StringType(),
    layer=StringType(),
    scanned_at=TimestampType(),
    mtime=DoubleType(),
    file_text=StringType(),
)
FEED_SCHEMA = _build_schema(
    doc_id=StringType(), extracted_at=TimestampType(), doc=StringType()
)

INPUT_SCHEMAS = {
    **SAMPLE_SCHEMAS,
    "raw_session_files": UPLOADS_SCHEMA,
    "layer_files": LAYER_FILES_SCHEMA,
    "kafka_session_docs": FEED_SCHEMA,
    "session_stat_docs": FEED_SCHEMA,
    "operator_docs": FEED_SCHEMA,
}
