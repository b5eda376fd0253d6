-- The two-by-two table of every drug and event that share a person.
SELECT DISTINCT drug_concept_id, event_concept_id,
       count(*) OVER (PARTITION BY drug_concept_id, event_concept_id) AS a,
       count(DISTINCT person_id) OVER (PARTITION BY drug_concept_id) - a AS b,
       count(DISTINCT person_id) OVER (PARTITION BY event_concept_id) - a AS c,
       count(DISTINCT person_id) OVER () - a - b - c AS d
FROM person_pairs
