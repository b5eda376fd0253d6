-- Each delivered age beside its repair and whole number.
SELECT ingest_order, age, age_clean, age_number FROM demo LEFT JOIN age_readings USING (age)
