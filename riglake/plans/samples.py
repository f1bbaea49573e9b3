"""Queries over the tracker and gripper samples."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from riglake.catalog.tables import TRACKERS
from riglake.operators.paging import Page
from riglake.operators.rows import union_tagged
from riglake.plans import examples
from riglake.plans.inputs import InputData, Inputs
from riglake.samples import gripping, pages, series, summaries, tracking, workspace
from riglake.schemas import GRIPPER_TABLES, SAMPLE_TABLES, TRACKER_TABLE


def session_tracker_summary(spark: SparkSession, data: InputData) -> DataFrame:
    """Summarise frames, time range, duration and mean tracker positions per session."""
    return summaries.summarise_tracker(Inputs(spark, data).tracker)


def session_gripper_summary(spark: SparkSession, data: InputData) -> DataFrame:
    """Summarise samples from both gripper tables per session and device."""
    return summaries.summarise_grippers(Inputs(spark, data).grippers.values())


def session_detail(
    spark: SparkSession,
    data: InputData,
    session_ids: Sequence[str] = examples.DETAIL_SESSIONS,
) -> DataFrame:
    """Return tracker and gripper summaries for the requested sessions, including those without samples."""
    inputs = Inputs(spark, data)
    tracker, *grippers = (inputs.table(name, session_ids) for name in SAMPLE_TABLES)
    return summaries.get_session_details(tracker, grippers, session_ids)


def frames_per_session(spark: SparkSession, data: InputData) -> DataFrame:
    """Count tracker frames per session, ranked newest first."""
    return summaries.count_frames(Inputs(spark, data).tracker)


def tracker_mean_position(
    spark: SparkSession, data: InputData, session_id: str = examples.SESSION_ID
) -> DataFrame:
    """Compute tracker 1's mean position and the frame count for one session."""
    return summaries.compute_mean_position(
        Inputs(spark, data).table(TRACKER_TABLE, [session_id]), session_id
    )


def gripper_stats_by_session(
    spark: SparkSession, data: InputData, gripper: str = GRIPPER_TABLES[0]
) -> DataFrame:
    """Compute the mean and maximum opening per session and device for one gripper table."""
    return summaries.summarise_opening_by_session(Inputs(spark, data).table(gripper))


def tracker_page(
    spark: SparkSession,
    data: InputData,
    session_id: str = examples.SESSION_ID,
    requests: Mapping[str, Page] = examples.TRACKER_PAGES,
    tracker_number: int | None = None,
    display: bool = False,
) -> DataFrame:
    """Paginate one session's tracker samples in a deterministic order."""
    tracker = Inputs(spark, data).table(TRACKER_TABLE, [session_id])
    return pages.paginate_tracker(
        tracker, session_id, requests, tracker_number=tracker_number, display=display
    )


def gripper_page(
    spark: SparkSession,
    data: InputData,
    session_id: str = examples.SESSION_ID,
    requests: Mapping[str, Page] = examples.GRIPPER_PAGES,
    grippers: Sequence[str] = GRIPPER_TABLES,
    display: bool = False,
) -> DataFrame:
    """Paginate one session's samples for each gripper in a deterministic order."""
    tables = {name: Inputs(spark, data).table(name, [session_id]) for name in grippers}
    paginated = {
        name: pages.paginate_gripper(df, session_id, requests, display=display)
        for name, df in tables.items()
    }
    return union_tagged(paginated, "table_name")


def tracker_poses(spark: SparkSession, data: InputData) -> DataFrame:
    """Unpivot the wide tracker samples to one row per pose."""
    return series.unpivot_poses(Inputs(spark, data).tracker)


def chart_series(spark: SparkSession, data: InputData) -> DataFrame:
    """Return the chart series of all sessions in long format."""
    return series.build_chart_points(Inputs(spark, data).samples)


def chart_downsample(spark: SparkSession, data: InputData) -> DataFrame:
    """Downsample the chart series to one point per second so that entire sessions can be plotted."""
    return series.downsample_chart_series(Inputs(spark, data).samples)


def tracker_frame_gaps(spark: SparkSession, data: InputData) -> DataFrame:
    """Report dropped, duplicate and unnumbered frames and the longest pause per recording."""
    return tracking.detect_frame_gaps(Inputs(spark, data).tracker)


def tracker_dropouts(spark: SparkSession, data: InputData) -> DataFrame:
    """Find runs of frames in which a tracker has no valid position."""
    return tracking.detect_dropouts(Inputs(spark, data).tracker)


def tracker_motion(spark: SparkSession, data: InputData) -> DataFrame:
    """Compute path length and speed per session and tracker."""
    return tracking.compute_motion_stats(Inputs(spark, data).tracker)


def tracker_device_health(spark: SparkSession, data: InputData) -> DataFrame:
    """Count lost positions and invalid rotations per physical tracker across all sessions."""
    inputs = Inputs(spark, data)
    return tracking.compute_device_health(inputs.tracker, inputs.catalog.read(TRACKERS))


def tracker_gripper_asof(spark: SparkSession, data: InputData) -> DataFrame:
    """Align each tracker timestamp with the latest opening of both grippers using an as-of join."""
    inputs = Inputs(spark, data)
    return gripping.align_with_frames(inputs.tracker, inputs.grippers)


def gripper_grasps(spark: SparkSession, data: InputData) -> DataFrame:
    """Return each grasp with its start time, release time and minimum opening."""
    return gripping.detect_grasps(Inputs(spark, data).grippers)


def gripper_clock_drift(spark: SparkSession, data: InputData) -> DataFrame:
    """Compute clock restarts and drift from the recorder's clock per gripper and session."""
    return gripping.compute_clock_drift(Inputs(spark, data).grippers)


def approx_gripper_quantiles(spark: SparkSession, data: InputData) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each gripper's opening."""
    return gripping.estimate_opening_quantiles(Inputs(spark, data).grippers)


def approx_workspace_coverage(spark: SparkSession, data: InputData) -> DataFrame:
    """Estimate the number of distinct 1 cm grid cells visited per scenario and tracker."""
    inputs = Inputs(spark, data)
    return workspace.estimate_coverage(inputs.tracker, inputs.feed_sessions)
