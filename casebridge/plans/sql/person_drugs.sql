-- Each person's distinct drugs, and when each was first started.
SELECT person_id, drug_concept_id, min(drug_exposure_start_date) AS started
FROM exposure_facts
WHERE person_id IS NOT NULL AND drug_concept_id IS NOT NULL
GROUP BY ALL
