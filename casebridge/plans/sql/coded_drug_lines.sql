-- The last delivery of each drug line, with its smallest concept.
SELECT d.*,
       (SELECT min(standard_concept_id)
        FROM standard_combined_drug_mapping m
        WHERE m.primaryid = d.primaryid AND m.drug_seq = d.drug_seq) AS standard_concept_id
FROM drug d
WHERE NOT EXISTS (
    SELECT 1
    FROM drug later
    WHERE later.primaryid = d.primaryid AND later.drug_seq = d.drug_seq
      AND later.ingest_order > d.ingest_order
)
