-- One person per standard report.
SELECT person_id, gender_concept_id, year_of_birth,
       NULL::INT AS race_concept_id, NULL::INT AS ethnicity_concept_id, location_id,
       person_id::VARCHAR AS person_source_value, sex AS gender_source_value
FROM dated_reports
LEFT JOIN staged_location ON location_source_value = occr_country
LEFT JOIN gender_concepts USING (sex)
