"""Clean feed documents into typed staging tables with one current row per key."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from riglake.functions import convert, json
from riglake.functions.text import null_if_empty
from riglake.operators.documents import top_level_keys, value_at, with_document
from riglake.operators.rows import first_per_key
from riglake.sinks.store import Table

# Converters from a JSON value to each staging column type.
_CONVERSIONS: dict[str, Callable[[Column], Column]] = {
    "string": convert.to_label,
    "double": convert.to_measure,
    "int": convert.to_truncated_int,
    "boolean": convert.to_flag,
    "date": convert.to_day,
    "timestamp": convert.to_instant,
    "decimal(12,4)": convert.to_money,
}


@dataclass(frozen=True)
class Field:
    """A staging column and its source path in the document, which defaults to the column name."""

    column: str
    data_type: str
    source: str | None = None

    @property
    def path(self) -> str:
        return self.source or self.column

    def raw(self) -> Column:
        return value_at(self.path)

    def typed(self) -> Column:
        return _CONVERSIONS[self.data_type](self.raw())

    def is_unfit(self) -> Column:
        """Check whether the value is present but fails type conversion."""
        return ~json.is_missing(self.raw()) & self.typed().isNull()


_DATE = Field("session_date", "date", "date")


@dataclass(frozen=True)
class Feed:
    """A document collection and its target staging table.

    ``key`` is the staging table's key and ``id_column`` stores the document id. ``secrets`` are
    top-level keys whose values must not be stored anywhere.
    """

    name: str
    input_table: str
    key: str
    id_column: str
    fields: tuple[Field, ...]
    secrets: tuple[str, ...] = ()

    @cached_property
    def table(self) -> Table:
        """The staging table definition. The latest extract takes precedence, then the last document to arrive."""
        id_ddl = [
            f"{name} string" for name in dict.fromkeys((self.key, self.id_column))
        ]
        field_ddl = [f"{field.column} {field.data_type}" for field in self.fields]
        schema = ", ".join(
            [*id_ddl, *field_ddl, "raw_doc string", "loaded_at timestamp"]
        )
        return Table(
            f"stage_{self.name}",
            schema,
            (self.key,),
            precedence=("-loaded_at", f"-{self.id_column}"),
        )

    def parse(self, docs_df: DataFrame) -> DataFrame:
        """Parse each document into a row with its ``doc_status``, ids, load timestamp and raw field values."""
        key_paths = [self.key] if self.key != self.id_column else []
        parsed_df = with_document(
            docs_df,
            "doc",
            top_level_keys([*key_paths, *(field.path for field in self.fields)]),
        )
        return parsed_df.select(
            col("status").alias("doc_status"), *self._identity, "doc", "document"
        )

    @cached_property
    def _identity(self) -> list[Column]:
        columns = {self.id_column: col("doc_id"), "loaded_at": col("extracted_at")}
        if self.key != self.id_column:
            columns[self.key] = coalesce(
                null_if_empty(convert.to_string(value_at(self.key))), "doc_id"
            )
        return [value.alias(name) for name, value in columns.items()]

    def clean(self, docs_df: DataFrame) -> DataFrame:
        """Return each document's ``doc_status`` and staging columns, which are valid only if the status is ``ok``."""
        return self.parse(docs_df).withColumns(self._converted).drop("doc", "document")

    @cached_property
    def typed_columns(self) -> dict[str, Column]:
        """Expressions that convert the raw values from :meth:`parse` to each field's type."""
        return {field.column: field.typed() for field in self.fields}

    @cached_property
    def _converted(self) -> dict[str, Column]:
        return {
            **self.typed_columns,
            "raw_doc": self._storable_text(),
            "has_bad_date": _DATE.is_unfit() if _DATE in self.fields else lit(False),
        }

    def _storable_text(self) -> Column:
        """Return standard JSON without secrets. Invalid documents are kept as is, or nulled if the feed has secrets."""
        is_valid = col("doc_status") == "ok"
        normalized_json = json.null_non_finite(col("doc"))
        if self.secrets:
            return when(
                is_valid,
                json.filter_keys(normalized_json, lambda key: ~key.isin(*self.secrets)),
            )
        return when(is_valid, normalized_json).otherwise(col("doc"))

    def current_rows(self, cleaned_df: DataFrame) -> DataFrame:
        """Return the latest valid staging row for each key in the cleaned documents."""
        return self.table.winners(filter_valid_documents(cleaned_df))

    def stage(self, docs_df: DataFrame) -> DataFrame:
        """Build the staging table from any number of extracts, deduplicating before type conversion."""
        latest_df = first_per_key(
            filter_valid_documents(self.parse(docs_df)),
            self.table.key,
            self.table.winner_first,
        )
        return latest_df.withColumns(self._converted).select(*self.table.columns)

    def issues(self, cleaned_df: DataFrame) -> DataFrame:
        """Return quarantine rows for rejected documents and for staged documents with an unparseable date."""
        is_rejected = col("doc_status") != "ok"
        return cleaned_df.filter(is_rejected | col("has_bad_date")).select(
            lit(self.name).alias("feed"),
            col(self.id_column).alias("doc_id"),
            col("loaded_at").alias("extracted_at"),
            when(is_rejected, col("doc_status")).otherwise("bad_date").alias("reason"),
            col("raw_doc").alias("doc"),
        )


def filter_valid_documents(df: DataFrame) -> DataFrame:
    """Keep only documents that are valid JSON objects."""
    return df.filter(col("doc_status") == "ok")


_COMMON_SESSION_FIELDS = (
    Field("station_id", "string"),
    Field("operator_code", "string", "operator"),
    Field("scenario", "string"),
)

STOP_REPORTS = Feed(
    name="kafka_sessions",
    input_table="kafka_session_docs",
    key="session_id",
    id_column="mongo_id",
    fields=(
        *_COMMON_SESSION_FIELDS,
        Field("ts_stop", "double"),
        Field("duration_s", "double"),
        Field("failed", "boolean"),
        Field("upload_status", "string"),
        Field("size_gb", "double"),
        _DATE,
        Field("hour", "int"),
        Field("month", "string"),
    ),
)
SESSION_STATS = Feed(
    name="session_stats",
    input_table="session_stat_docs",
    key="session_id",
    id_column="mongo_id",
    fields=(
        *_COMMON_SESSION_FIELDS,
        Field("duration_s", "double"),
        Field("size_gb", "double"),
        Field("failed", "boolean"),
        Field("upload_success", "boolean"),
        _DATE,
        Field("hour", "int"),
        Field("ingested_at", "timestamp"),
    ),
)
OPERATORS = Feed(
    name="operators",
    input_table="operator_docs",
    key="operator_id",
    id_column="operator_id",
    fields=(
        Field("employee_code", "string"),
        Field("full_name", "string"),
        Field("username", "string"),
        Field("role", "string"),
        Field("site_id", "string"),
        Field("rig_id", "string"),
        Field("status", "string"),
        Field("hourly_cost", "decimal(12,4)", "cost_profile.hourly_cost"),
        Field("currency", "string", "cost_profile.currency"),
    ),
    secrets=("password",),
)

SESSION_FEEDS = (STOP_REPORTS, SESSION_STATS)
FEEDS = (*SESSION_FEEDS, OPERATORS)

# The latest issue for each quarantined document.
QUARANTINE = Table(
    "feed_quarantine",
    "feed string, doc_id string, extracted_at timestamp, reason string, doc string",
    key=("feed", "doc_id"),
    precedence=("-extracted_at",),
)
