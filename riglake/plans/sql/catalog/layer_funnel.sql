SELECT month, count(*) AS sessions,
       count(*) FILTER ('inbox' IN layers) AS in_inbox,
       count(*) FILTER ('bronze' IN layers) AS in_bronze,
       count(*) FILTER ('silver' IN layers) AS in_silver,
       count(*) FILTER ('gold' IN layers) AS in_gold,
       count(*) FILTER (
           ('gold' IN layers AND 'silver' NOT IN layers) OR ('silver' IN layers AND 'bronze' NOT IN layers)
       ) AS skipped_layer,
       in_gold / sessions AS gold_rate
FROM (
    SELECT strftime(min(start_time) AT TIME ZONE 'UTC', '%Y-%m') AS month, list(layer) AS layers
    FROM catalog_sessions
    GROUP BY session_id
)
GROUP BY month
