-- The conditions after a backfill.
SELECT * REPLACE (
           row_number() OVER (ORDER BY batch, condition_occurrence_id) AS condition_occurrence_id,
           coalesce(condition_concept_id, 0) AS condition_concept_id,
           coalesce(condition_start_date, '0001-01-01') AS condition_start_date
       )
FROM (
    SELECT 1 AS batch, * FROM within(early_reports, staged_condition_occurrence)
    UNION ALL SELECT 2, * FROM without(early_reports, staged_condition_occurrence)
)
WHERE person_id IS NOT NULL
