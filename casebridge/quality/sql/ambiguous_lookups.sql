-- Lookup keys that supply more than one value.
SELECT source_table, primaryid, drug_seq, count(DISTINCT supplied) AS candidates,
       count(*) AS row_count
FROM (
    SELECT 'unique_all_casedemo' AS source_table, primaryid, NULL::VARCHAR AS drug_seq,
           json_array(event_dt, age, sex, reporter_country)::VARCHAR AS supplied
    FROM unique_all_casedemo
    UNION ALL
    SELECT 'reac', primaryid, NULL, json_array(caseid, drug_rec_act, filename)::VARCHAR FROM reac
    UNION ALL SELECT 'indi', primaryid, NULL, json_array(caseid, filename)::VARCHAR FROM indi
    UNION ALL SELECT 'unique_all_case', primaryid, NULL, caseid FROM unique_all_case
    UNION ALL
    SELECT 'standard_combined_drug_mapping', primaryid, drug_seq, standard_concept_id::VARCHAR
    FROM standard_combined_drug_mapping
    WHERE drug_seq IS NOT NULL
)
WHERE primaryid IS NOT NULL
GROUP BY ALL
HAVING candidates >= 2
