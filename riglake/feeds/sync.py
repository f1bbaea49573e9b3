"""Load feed extracts into the stored staging tables."""

from collections.abc import Mapping
from concurrent.futures import Future
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from riglake.concurrency import run_concurrently
from riglake.feeds.staging import QUARANTINE, Feed
from riglake.functions.numbers import sum_or_zero
from riglake.operators.rows import union_all
from riglake.scratch import Workspace
from riglake.sinks.store import Snapshot, Store, Table

LOADS = Table(
    "feed_loads",
    "extracted_at timestamp, table_name string, docs_read bigint, docs_rejected bigint, inserted bigint, "
    "updated bigint, total_rows bigint",
    key=("extracted_at", "table_name"),
    # A rerun inserts no rows and must not overwrite the original load's metrics.
    precedence=("-inserted",),
)


def load_feeds(
    store: Store,
    extracts: Mapping[Feed, DataFrame],
    extracted_at: datetime | None = None,
    after: Future | None = None,
) -> None:
    """Atomically upsert the extracts into their staging tables and their issues into the quarantine table.

    Each document is parsed once. If ``extracted_at`` is given, load metrics are written to ``feed_loads`` with that
    timestamp, in the same version as the rows they describe. The commit waits for the ``after`` future, if any.
    """
    with Workspace(store.spark) as workspace:
        cleaned_by_feed = run_concurrently(
            store.spark,
            lambda feed: workspace.materialize(feed.clean(extracts[feed])),
            extracts,
        )
        changes = {
            feed.table: feed.current_rows(df) for feed, df in cleaned_by_feed.items()
        }
        changes[QUARANTINE] = union_all(
            feed.issues(df) for feed, df in cleaned_by_feed.items()
        )
        changes[QUARANTINE] = QUARANTINE.winners(changes[QUARANTINE])
        if extracted_at is not None:
            changes[LOADS] = _compute_load_metrics(
                store.snapshot(), cleaned_by_feed
            ).withColumn("extracted_at", lit(extracted_at))
        store.upsert(changes, reloaded=changes, after=after)


def _compute_load_metrics(
    previous_snapshot: Snapshot, cleaned_by_feed: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Count documents and keys with one shuffle for all feeds. Rejected documents are grouped under a null key."""

    def union_feed_keys(feed: Feed) -> DataFrame:
        key = when(col("doc_status") == "ok", col(feed.key)).alias("key")
        incoming_df = cleaned_by_feed[feed].select(key, lit(1).alias("docs"))
        stored_df = previous_snapshot.read(feed.table).select(
            col(feed.key).alias("key"), lit(1).alias("stored")
        )
        placeholder_df = incoming_df.sparkSession.range(1).select(lit(0).alias("docs"))
        return union_all([incoming_df, stored_df, placeholder_df], pad=True).withColumn(
            "table_name", lit(feed.table.name)
        )

    has_key = col("key").isNotNull()
    was_read = col("docs") > 0
    was_stored = col("stored") > 0
    return (
        union_all(map(union_feed_keys, cleaned_by_feed))
        .groupBy("table_name", "key")
        .agg(sum_or_zero("docs").alias("docs"), count("stored").alias("stored"))
        .groupBy("table_name")
        .agg(
            F.sum("docs").alias("docs_read"),
            F.sum(when(~has_key, col("docs"))).alias("docs_rejected"),
            count_if(has_key & ~was_stored).alias("inserted"),
            count_if(was_read & was_stored).alias("updated"),
            count_if(has_key).alias("total_rows"),
        )
    )
