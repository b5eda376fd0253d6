-- Each delivered sex beside its concept.
SELECT ingest_order, sex, gender_concept_id FROM demo LEFT JOIN gender_concepts USING (sex)
