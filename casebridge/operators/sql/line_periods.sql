-- One start, end and supply per drug line.
SELECT line, line_key, start_date, end_date,
       CASE WHEN days = 0 THEN 1 WHEN days > 0 OR NOT $null_negative_supply THEN days END::INT
           AS days_supply
FROM (
    SELECT line, line_key, as_date(start_dt) AS start_date, as_date(end_dt) AS end_date,
           coalesce(end_date - start_date + 1, max(duration_days) OVER (PARTITION BY line)) AS days
    FROM retained_episodes
    WHERE line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY start_dt, end_dt) = 1
)
