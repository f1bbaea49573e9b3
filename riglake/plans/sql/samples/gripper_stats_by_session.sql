SELECT session_id, pince_id, round(avg(ouverture_mm), 2) AS avg_ouverture,
       round(max(ouverture_mm), 2) AS max_ouverture, dense_rank() OVER (ORDER BY session_id DESC) AS session_position
FROM pince1_data
GROUP BY 1, 2
