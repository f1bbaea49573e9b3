SELECT operator_key, matches, ['unmatched', 'matched', 'ambiguous'][1 + least(matches, 2)] AS match_state,
       count(*) AS sessions, sum(raw_hours) AS raw_hours, count(DISTINCT operator) AS spellings
FROM (
    SELECT *, upper(operator) AS operator_key,
           (SELECT count(*) FROM dim_operators WHERE upper(username) = upper(operator)) AS matches
    FROM session_feed_dedup
)
GROUP BY operator_key, matches
