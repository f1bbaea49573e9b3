WITH months AS (
    SELECT month, 12 * year(session_date) + month(session_date) AS month_no, operator_id, site_id,
           count(*) AS sessions, count(*) FILTER (NOT failed) AS accepted
    FROM staffed_sessions
    WHERE operator_id IS NOT NULL AND session_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.* EXCLUDE (month_no),
       (rank() OVER (PARTITION BY m.month, m.site_id ORDER BY m.accepted DESC))::INTEGER AS site_rank,
       m.accepted - earlier.accepted AS accepted_change
FROM months AS m
LEFT JOIN months AS earlier ON earlier.operator_id = m.operator_id AND earlier.month_no = m.month_no - 1
