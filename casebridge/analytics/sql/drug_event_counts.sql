-- Edges, persons and deaths per drug and adverse event.
SELECT concept_id_1 AS drug_concept_id, concept_id_2 AS event_concept_id,
       count(*) AS links,
       count(DISTINCT person_id_1) AS persons,
       count(DISTINCT person_id_1) FILTER (person_id_1 IN (SELECT person_id FROM death_facts))
           AS deaths
FROM staged_edges
WHERE relationship_concept_id = 45754811 AND concept_id_1 IS NOT NULL AND concept_id_2 IS NOT NULL
GROUP BY ALL
