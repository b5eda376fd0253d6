-- Per field, the filled source values that yield nothing.
SELECT field_name,
       count(is_empty) AS row_count,
       count(source_value) AS source_filled,
       count(source_value) FILTER (is_empty) AS lost,
       lost / nullif(source_filled, 0) AS loss_rate
FROM unnest(['gender', 'birth_year', 'drug', 'route', 'indication', 'reaction', 'outcome', 'weight',
             'weight_unit']) fields (field_name)
LEFT JOIN (
    SELECT field_name, source_value, concept_id IS NULL AS is_empty FROM coded_values
    UNION ALL SELECT 'birth_year', age, year_of_birth IS NULL FROM dated_reports
    UNION ALL SELECT 'weight', value_source_value, value_as_number IS NULL FROM measurement_facts
) USING (field_name)
GROUP BY field_name
