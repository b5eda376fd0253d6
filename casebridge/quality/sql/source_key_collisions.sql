-- Drug lines whose key another report shares.
SELECT primaryid, line_seq, as_id(primaryid || line_seq) AS line_key,
       count(DISTINCT primaryid) OVER (PARTITION BY line_key) AS reports
FROM (
    SELECT primaryid, drug_seq AS line_seq FROM standard_drug
    UNION SELECT primaryid, dsg_drug_seq FROM standard_ther
    UNION SELECT primaryid, indi_drug_seq FROM standard_case_indication
)
WHERE line_key IS NOT NULL
QUALIFY reports >= 2
