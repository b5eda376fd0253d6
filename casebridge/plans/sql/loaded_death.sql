-- The deaths after a backfill.
SELECT * REPLACE (coalesce(death_date, '0001-01-01') AS death_date)
FROM (
    SELECT 1 AS batch, * FROM within(early_reports, staged_death)
    UNION ALL SELECT 2, * FROM without(early_reports, staged_death)
)
WHERE person_id IS NOT NULL
