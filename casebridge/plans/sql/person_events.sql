-- Each person's distinct adverse events, and their date.
SELECT DISTINCT person_id, observation_concept_id AS event_concept_id, observation_date
FROM observation_facts
WHERE qualifier_concept_id = 44788367
  AND person_id IS NOT NULL AND observation_concept_id IS NOT NULL
