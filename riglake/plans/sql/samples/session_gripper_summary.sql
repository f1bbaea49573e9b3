SELECT session_id, pince_id, count(*) AS nb_mesures, round(avg(ouverture_mm), 2) AS avg_ouverture_mm,
       round(max(ouverture_mm), 2) AS max_ouverture_mm, round(avg(angle_deg), 2) AS avg_angle_deg
FROM gripper_samples
GROUP BY ALL
