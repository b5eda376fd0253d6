-- The observations after a backfill.
SELECT * REPLACE (
           row_number() OVER (ORDER BY batch, observation_id) AS observation_id,
           coalesce(observation_concept_id, 0) AS observation_concept_id,
           coalesce(observation_date, '0001-01-01') AS observation_date
       )
FROM (
    SELECT 1 AS batch, * FROM within(early_reports, staged_observation)
    UNION ALL SELECT 2, * FROM without(early_reports, staged_observation)
)
WHERE person_id IS NOT NULL
