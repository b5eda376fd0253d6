-- The rows and persons of each table in the extract of each top drug class.
WITH below AS (
    SELECT ancestor_concept_id AS class_concept_id, descendant_concept_id AS concept_id
    FROM concept_ancestors WHERE hierarchy = 'drug'
),
tops AS (
    SELECT class_concept_id FROM below WHERE class_concept_id <> concept_id
    EXCEPT SELECT concept_id FROM below WHERE class_concept_id <> concept_id
),
exposed AS (
    SELECT DISTINCT class_concept_id, person_id
    FROM accepted_rows JOIN below USING (concept_id) JOIN tops USING (class_concept_id)
    WHERE table_name = 'drug_exposure' AND person_id IN (SELECT person_id FROM staged_person)
),
extracted AS (
    SELECT class_concept_id, table_name, person_id FROM accepted_rows JOIN exposed USING (person_id)
    UNION ALL
    SELECT a.class_concept_id, table_name, NULL
    FROM accepted_rows
    JOIN exposed a ON a.person_id = person_id_1
    JOIN exposed b ON b.person_id = person_id_2 AND b.class_concept_id = a.class_concept_id
    UNION ALL
    SELECT class_concept_id, 'location', NULL
    FROM staged_person JOIN exposed USING (person_id)
    WHERE location_id IS NOT NULL
    GROUP BY class_concept_id, location_id
)
SELECT class_concept_id, table_name,
       count(extracted.table_name) AS row_count, count(DISTINCT person_id) AS persons
FROM (
    SELECT DISTINCT class_concept_id,
           unnest(['location', 'person', 'condition_occurrence', 'death', 'drug_exposure',
                   'observation', 'fact_relationship', 'measurement']) AS table_name
    FROM exposed
)
LEFT JOIN extracted USING (class_concept_id, table_name)
GROUP BY ALL
