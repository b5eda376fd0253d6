-- The persons after a backfill.
SELECT * REPLACE (
           coalesce(gender_concept_id, 0) AS gender_concept_id,
           coalesce(year_of_birth, 0) AS year_of_birth,
           0 AS race_concept_id,
           0 AS ethnicity_concept_id,
           location_id + (SELECT count(*) FROM loaded_location l WHERE l.batch < p.batch)
               AS location_id
       )
FROM (
    SELECT 1 AS batch, * FROM within(early_reports, staged_person)
    UNION ALL SELECT 2, * FROM without(early_reports, staged_person)
) p
WHERE person_id IS NOT NULL
