-- Conditions as they are staged, with dates as text.
SELECT * EXCLUDE (line) REPLACE (condition_start_date::VARCHAR AS condition_start_date)
FROM condition_facts
