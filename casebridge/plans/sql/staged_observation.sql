-- Observations as they are staged, with dates as text.
SELECT * EXCLUDE (patient) REPLACE (observation_date::VARCHAR AS observation_date)
FROM observation_facts
