-- Every drug line with its key, and the text by which the options match it to others.
SELECT primaryid, seq,
       as_id(primaryid || seq) AS line_key,
       CASE WHEN $join_on_key_pair THEN length(primaryid) || ':' || primaryid || seq
            WHEN $isolate_reports THEN primaryid || ':' || line_key
            ELSE line_key::VARCHAR
       END AS line
FROM (
    SELECT primaryid, drug_seq AS seq FROM drug
    UNION SELECT primaryid, dsg_drug_seq FROM ther
    UNION SELECT primaryid, indi_drug_seq FROM standard_case_indication
)
