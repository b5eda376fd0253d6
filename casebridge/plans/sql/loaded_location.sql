-- The locations after a backfill.
SELECT * REPLACE (row_number() OVER (ORDER BY batch, location_id) AS location_id)
FROM (
    SELECT 1 AS batch, * FROM within(early_reports, staged_location)
    UNION ALL SELECT 2, * FROM without(early_reports, staged_location)
)
