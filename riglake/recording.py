"""Append layer scans and feed extracts to a folder of input tables.

A store keeps only the latest state, so audits, operator history and streaming jobs read these tables instead.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riglake.feeds.staging import Feed
from riglake.operators.rows import union_all
from riglake.schemas import INPUT_SCHEMAS
from riglake.sources.folders import UNLISTABLE
from riglake.sources.layers import LayerScan, is_metadata_file
from riglake.sources.tables import table_path


def record_scan(scan: LayerScan, data_dir: str) -> None:
    """Append every listed file to ``layer_files``. Only metadata files are read; the others have null text.

    Raises ``OSError`` without writing if a folder could not be listed, as its files would appear to be deleted.
    A folder whose name is not valid UTF-8 is recorded under its own path, with a trailing slash.
    """
    is_metadata = is_metadata_file(col("file_path"))
    dfs = [
        scan.fetch(scan.listing.filter(is_metadata)),
        scan.listing.filter(~is_metadata),
    ]
    if scan.errors is not None:
        if listing_error := scan.errors.filter(col("error") == UNLISTABLE).first():
            raise OSError(f"cannot list {listing_error.file_path}")
        dfs.append(scan.errors)
    _append_to_table(union_all(dfs, pad=True), data_dir, "layer_files")


def record_extracts(extracts: Mapping[Feed, DataFrame], data_dir: str) -> None:
    """Redact each extract and append it to its feed's table, blanking malformed documents that may contain secrets."""
    for feed, docs in extracts.items():
        redacted = (
            feed.clean(docs)
            .select(feed.id_column, "loaded_at", "raw_doc")
            .fillna({"raw_doc": ""})
        )
        _append_to_table(
            redacted.toDF("doc_id", "extracted_at", "doc"), data_dir, feed.input_table
        )


def _append_to_table(df: DataFrame, data_dir: str, table: str) -> None:
    df.select(*INPUT_SCHEMAS[table].names).write.parquet(
        table_path(data_dir, table), mode="append"
    )
