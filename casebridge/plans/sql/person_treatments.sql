-- Each person's distinct drugs with the conditions that they were given for.
SELECT DISTINCT person_id_1 AS person_id, concept_id_1 AS drug_concept_id,
       concept_id_2 AS condition_concept_id
FROM staged_edges
WHERE relationship_concept_id = 44818734 AND person_id_1 = person_id_2
  AND concept_id_1 IS NOT NULL AND concept_id_2 IS NOT NULL
