-- Deaths as they are staged, with dates as text.
SELECT * REPLACE (death_date::VARCHAR AS death_date) FROM death_facts
