-- Exposures as they are staged, with dates as text.
SELECT * EXCLUDE (line, patient) REPLACE (
           drug_exposure_start_date::VARCHAR AS drug_exposure_start_date,
           drug_exposure_end_date::VARCHAR AS drug_exposure_end_date
       )
FROM exposure_facts
