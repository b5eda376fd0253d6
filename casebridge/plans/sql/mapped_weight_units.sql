-- Each delivered weight unit beside its concept.
SELECT ingest_order, wt_cod, unit_concept_id FROM demo LEFT JOIN unit_concepts USING (wt_cod)
