"""Pagination of a session's samples, in a deterministic order that is independent of file layout."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riglake.operators.paging import Page, take_pages
from riglake.samples.series import POSE_CLOCKS, tracker_pose_columns
from riglake.schemas import TRACKER_NUMBERS, position_columns

_PAGE_COLUMNS = ("request", "row_no")


def _paginate_session(
    samples: DataFrame, session_id: str, counter_col: str, requests: Mapping[str, Page]
) -> DataFrame:
    """Paginate a session by device counter, then timestamp, using the remaining columns as tie-breakers."""
    sort_columns = list(dict.fromkeys([counter_col, "timestamp_ns", *samples.columns]))
    return take_pages(
        samples.filter(col("session_id") == session_id), sort_columns, requests
    )


def paginate_tracker(
    tracker: DataFrame,
    session_id: str,
    requests: Mapping[str, Page],
    *,
    tracker_number: int | str | None = None,
    display: bool = False,
) -> DataFrame:
    """Paginate one session's tracker samples.

    A ``tracker_number`` of 1, 2 or 3 selects that tracker's pose. Any other value keeps all columns, unless
    ``display`` is set, which limits the sample columns to the frame number, timestamp and nine position columns.
    """
    pages = _paginate_session(tracker, session_id, "frame_number", requests)
    if str(tracker_number) in map(str, TRACKER_NUMBERS):
        pose = (
            column.alias(name)
            for name, column in tracker_pose_columns(int(tracker_number)).items()
        )
        return pages.select(*_PAGE_COLUMNS, *POSE_CLOCKS, *pose)
    if display:
        positions = (
            name for number in TRACKER_NUMBERS for name in position_columns(number)
        )
        return pages.select(
            *_PAGE_COLUMNS, "frame_number", "timestamp_text", *positions
        )
    return pages


def paginate_gripper(
    gripper: DataFrame,
    session_id: str,
    requests: Mapping[str, Page],
    *,
    display: bool = False,
) -> DataFrame:
    """Paginate one gripper's samples. ``display`` also drops ``time_seconds``, the offset from session start."""
    pages = _paginate_session(gripper, session_id, "t_ms", requests).drop(
        "session_id", "timestamp_ns"
    )
    return pages.drop("time_seconds") if display else pages
