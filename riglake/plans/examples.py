"""Default arguments for the parameterized queries. Each set covers a typical case and edge cases."""

from riglake.operators.paging import Page

SESSION_ID = "session_20250414_060000"

DETAIL_SESSIONS = (SESSION_ID, "session_19990101_000000")
LOOKUP_IDS = ("20250414_060000", SESSION_ID, "19990101_000000")

TRACKER_PAGES = {
    "a": Page(-3, 500),
    "b": Page(60, 0),
    "c": Page(40),
    "d": Page(5000, 25),
}
GRIPPER_PAGES = {"a": Page(-3, 500), "b": Page(30, 0), "c": Page(2000)}

FOLDER_SEARCHES = ("  CÂBLE ", '"failed":true', "_BIS", "invalid", " ")
QUICK_SEARCH = " CÂBLE "
ENTRY_SEARCHES = (" CÂBLE", 'time ""', "Head")
PATTERNS = (
    {"failed": False, "video_config": {"fps": 30}},
    {"tags": ["câble"]},
    {"review": {"passed": True}},
)
EXPORT_KEYS = ("failed", "notes", "scenario", "start_time", "video_config")

TRAINING_CUTOFF = "2025-07-15"

CONSOLE_STATEMENTS = (
    "  select distinct t.session_id from tracker_positions t",
    "SELECT pince_id, sw FROM pince1_data WHERE sw = 'ON'",
    "DROP TABLE pince2_data",
    "WITH a AS (SELECT 1) SELECT * FROM a",
    "   ",
    "SELECT no_such_column FROM pince2_data",
    "SELECT 1; DROP TABLE pince2_data",
    "SELECT t_ms FROM pince2_data",
)

# Capture volume per scenario, and how much of it has reached the gold layer and landed in the lake.
SCENARIO_YIELD_SQL = """
SELECT f.scenario,
       count(*) AS sessions,
       count(CASE WHEN f.gold_copies > 0 THEN 1 END) AS gold_sessions,
       count(t.frames) AS landed_sessions,
       CAST(coalesce(sum(t.frames), 0) AS BIGINT) AS tracker_frames,
       CAST(coalesce(sum(g.samples), 0) AS BIGINT) AS gripper_samples,
       sum(f.raw_hours) AS raw_hours,
       count(DISTINCT f.site_id) AS sites
FROM (
    SELECT session_id, scenario, raw_hours, min(site_id) AS site_id,
           count(CASE WHEN layer = 'gold' THEN 1 END) AS gold_copies
    FROM fact_capture_sessions
    GROUP BY session_id, scenario, raw_hours
) f
LEFT JOIN (SELECT session_id, count(*) AS frames FROM tracker_positions GROUP BY session_id) t
    ON t.session_id = f.session_id
LEFT JOIN (
    SELECT session_id, count(*) AS samples
    FROM (SELECT session_id FROM pince1_data UNION ALL SELECT session_id FROM pince2_data) p
    GROUP BY session_id
) g ON g.session_id = f.session_id
GROUP BY f.scenario
"""
