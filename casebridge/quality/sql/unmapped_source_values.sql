-- Spellings without a concept, ranked within their field.
SELECT field_name, source_value, count(*) AS row_count, count(DISTINCT person_id) AS persons,
       row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, source_value) AS priority
FROM coded_values
WHERE source_value IS NOT NULL AND concept_id IS NULL
GROUP BY field_name, source_value
