-- The measurements after a backfill.
SELECT * REPLACE (
           row_number() OVER (ORDER BY batch, measurement_id) AS measurement_id,
           coalesce(measurement_date, '0001-01-01') AS measurement_date
       )
FROM (
    SELECT 1 AS batch, * FROM within(early_reports, staged_measurement)
    UNION ALL SELECT 2, * FROM without(early_reports, staged_measurement)
)
WHERE person_id IS NOT NULL
