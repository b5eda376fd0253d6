-- Each delivered age and event date beside the birth year that they imply.
SELECT ingest_order, event_dt, age, age_cod, year_of_birth
FROM demo LEFT JOIN birth_year_readings USING (event_dt, age, age_cod)
