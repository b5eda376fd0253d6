-- Measurements as they are staged, with dates as text.
SELECT * REPLACE (measurement_date::VARCHAR AS measurement_date) FROM measurement_facts
