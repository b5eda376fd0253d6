-- Curated reactions with the details of their report's first raw reaction.
SELECT o.*, caseid, drug_rec_act, filename
FROM standard_case_outcome o
LEFT JOIN (
    SELECT *
    FROM reac
    QUALIFY row_number() OVER (PARTITION BY primaryid ORDER BY caseid, drug_rec_act, filename) = 1
) USING (primaryid)
