-- The period of each drug line, with dates as text.
SELECT line_key, start_date::VARCHAR AS start_date, end_date::VARCHAR AS end_date, days_supply
FROM line_periods
