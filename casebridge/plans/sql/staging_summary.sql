-- Filled values and longest text of each column of the staged tables that have rows.
SELECT table_name, column_name,
       count(*) AS row_count,
       count(content) AS filled,
       max(length(content))
           FILTER (regexp_full_match(column_name, 'lot_number|.*_source_value'))::INT AS max_length
FROM (
    SELECT table_name, unnest(json_keys(record)) AS column_name, record ->> column_name AS content
    FROM (
        SELECT 'location' AS table_name, to_json(t) AS record FROM staged_location t
        UNION ALL SELECT 'person', to_json(t) FROM staged_person t
        UNION ALL SELECT 'condition_occurrence', to_json(t) FROM staged_condition_occurrence t
        UNION ALL SELECT 'death', to_json(t) FROM staged_death t
        UNION ALL SELECT 'drug_exposure', to_json(t) FROM staged_drug_exposure t
        UNION ALL SELECT 'observation', to_json(t) FROM staged_observation t
        UNION ALL SELECT 'measurement', to_json(t) FROM staged_measurement t
        UNION ALL SELECT 'fact_relationship', to_json(t)
        FROM (SELECT COLUMNS('domain|fact_id|relationship') FROM staged_edges) t
    )
)
GROUP BY ALL
