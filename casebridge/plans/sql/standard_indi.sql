-- Curated indications with the details of their report's first raw indication.
SELECT i.*, caseid, filename
FROM standard_case_indication i
LEFT JOIN (
    SELECT *
    FROM indi
    QUALIFY row_number() OVER (PARTITION BY primaryid ORDER BY caseid, filename) = 1
) USING (primaryid)
