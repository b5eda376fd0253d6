-- Nulls and malformed values in each column of the inputs that have rows.
SELECT table_name, column_name,
       count(*) AS row_count,
       count(*) - count(content) AS null_count,
       count(content) FILTER (
           CASE WHEN regexp_full_match(column_name, 'primaryid|caseid|caseversion|.*drug_seq')
                    THEN NOT regexp_full_match(content, '[0-9]+')
                WHEN ends_with(column_name, '_dt') THEN as_date(content) IS NULL
                WHEN column_name IN ('age', 'wt', 'dur')
                    THEN NOT regexp_full_match(content, '[0-9]+(\.[0-9]+)?')
                WHEN ends_with(column_name, '_concept_id') THEN try_cast(content AS INT) <= 0
           END
       ) AS malformed_count
FROM (
    SELECT table_name, unnest(json_keys(record)) AS column_name, record ->> column_name AS content
    FROM (
        SELECT 'demo' AS table_name, to_json(t) AS record FROM demo t
        UNION ALL SELECT 'drug', to_json(t) FROM drug t
        UNION ALL SELECT 'ther', to_json(t) FROM ther t
        UNION ALL SELECT 'reac', to_json(t) FROM reac t
        UNION ALL SELECT 'indi', to_json(t) FROM indi t
        UNION ALL SELECT 'rpsr', to_json(t) FROM rpsr t
        UNION ALL SELECT 'unique_all_case', to_json(t) FROM unique_all_case t
        UNION ALL SELECT 'unique_all_casedemo', to_json(t) FROM unique_all_casedemo t
        UNION ALL SELECT 'standard_combined_drug_mapping', to_json(t)
        FROM standard_combined_drug_mapping t
        UNION ALL SELECT 'standard_case_outcome', to_json(t) FROM standard_case_outcome t
        UNION ALL SELECT 'standard_case_outcome_category', to_json(t)
        FROM standard_case_outcome_category t
        UNION ALL SELECT 'standard_case_indication', to_json(t) FROM standard_case_indication t
    )
)
GROUP BY ALL
