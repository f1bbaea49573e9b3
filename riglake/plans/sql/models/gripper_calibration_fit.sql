WITH usable AS (
    SELECT * FROM gripper_samples
    WHERE pince_id IS NOT NULL AND isfinite(angle_deg) AND ouverture_mm BETWEEN 0 AND 200
), lines AS (
    SELECT table_name, pince_id, regr_slope(angle_deg, ouverture_mm) AS slope,
           regr_intercept(angle_deg, ouverture_mm) AS intercept
    FROM usable
    GROUP BY ALL
    HAVING count(DISTINCT ouverture_mm) >= 10
)
SELECT table_name, pince_id, count(*) AS samples, slope, intercept,
       sqrt(avg((angle_deg - intercept - slope * ouverture_mm) ^ 2)) AS rmse
FROM usable
JOIN lines USING (table_name, pince_id)
GROUP BY ALL
