-- Each curated indication beside its condition concept.
SELECT *, coalesce(snomed_indication_concept_id, indication_concept_id) AS condition_concept_id
FROM standard_case_indication
