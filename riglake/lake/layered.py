"""Overlay a writable lake on a read-only archive, so new sessions can be ingested without copying old ones."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riglake.lake.base import Lake, merge_extents, to_row_extents


class LayeredLake(Lake):
    """A union of ``overlay`` and an archive. Sessions in ``overlay`` take precedence, and all writes go to it.

    ``read_archive`` takes the same arguments as :meth:`Lake.read` and may return more sessions than requested.
    """

    def __init__(
        self,
        overlay: Lake,
        read_archive: Callable[[str, Sequence[str] | None], DataFrame],
    ):
        super().__init__(overlay.spark, overlay.root)
        self._top = overlay
        self._read_archive = read_archive

    def read(self, table: str, session_ids: Sequence[str] | None = None) -> DataFrame:
        archive_df = self._read_archive(table, session_ids).join(
            self._top.sessions(table), "session_id", "left_anti"
        )
        combined_df = archive_df.unionByName(self._top.read(table, session_ids))
        return (
            combined_df
            if session_ids is None
            else combined_df.filter(col("session_id").isin(*session_ids))
        )

    def sessions(self, table: str) -> DataFrame:
        return (
            self._read_archive(table, None)
            .select("session_id")
            .union(self._top.sessions(table))
            .distinct()
        )

    def extents(self, table: str) -> DataFrame:
        """Return session extents, pre-aggregating the archive so the join runs on sessions rather than samples."""
        archive_df = merge_extents(
            to_row_extents(self._read_archive(table, None)), "session_id"
        )
        return archive_df.join(
            self._top.sessions(table), "session_id", "left_anti"
        ).unionByName(self._top.extents(table))

    def put_sessions(self, samples: Mapping[str, DataFrame]) -> None:
        self._top.put_sessions(samples)

    def register(self, table: str, sessions: DataFrame) -> None:
        self._top.register(table, sessions)
