-- The exposures after a backfill.
SELECT * EXCLUDE (drug_exposure_source_id) REPLACE (
           row_number() OVER (ORDER BY batch, drug_exposure_id) AS drug_exposure_id,
           coalesce(drug_concept_id, 0) AS drug_concept_id,
           coalesce(drug_exposure_start_date, '0001-01-01') AS drug_exposure_start_date,
           coalesce(drug_exposure_end_date, '0001-01-01') AS drug_exposure_end_date
       )
FROM (
    SELECT 1 AS batch, * FROM within(early_reports, staged_drug_exposure)
    UNION ALL SELECT 2, * FROM without(early_reports, staged_drug_exposure)
)
WHERE person_id IS NOT NULL
