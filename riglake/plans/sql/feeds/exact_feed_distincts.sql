SELECT period, count(*) AS docs, count(DISTINCT session_id) AS sessions,
       count(DISTINCT upper(operator_code)) AS operators
FROM (SELECT *, unnest([coalesce(strftime(session_date, '%Y-%m'), 'unknown'), 'all']) AS period FROM session_documents)
GROUP BY period
