-- The census after follow-ups have replaced the persons that they revise.
WITH followups AS (
    SELECT * FROM retaining(followup_versions, accepted_rows)
),
revised AS (
    SELECT person_id AS id FROM followups WHERE table_name = 'person'
),
remaining AS (
    SELECT *
    FROM retaining(early_versions, accepted_rows)
    ANTI JOIN revised own ON own.id = person_id
    ANTI JOIN revised origin ON origin.id = person_id_1
    ANTI JOIN revised destination ON destination.id = person_id_2
)
SELECT table_name, coalesce(concept_id, 0) AS concept_id,
       count(*) AS row_count,
       count(DISTINCT person_id) AS persons,
       count(*) FILTER (loaded_day = '0001-01-01') AS undated,
       max(loaded_day) AS latest_date
FROM (SELECT * FROM remaining UNION ALL SELECT * FROM followups)
GROUP BY ALL
