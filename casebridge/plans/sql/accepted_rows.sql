-- The rows that a load accepts, with their date as it is stored.
SELECT *,
       CASE WHEN table_name NOT IN ('location', 'person', 'fact_relationship')
            THEN coalesce(day::VARCHAR, '0001-01-01')
       END AS loaded_day
FROM batch_rows
WHERE accepted
