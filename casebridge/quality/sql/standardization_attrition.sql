-- Per delivered file, the rows that are not retained, superseded or kept.
SELECT table_name, filename,
       count(*) AS input_rows,
       count(*) - count(listed.primaryid) AS not_retained,
       count(listed.primaryid) FILTER (has_later) AS superseded,
       input_rows - not_retained - superseded AS kept
FROM (
    SELECT 'demo' AS table_name, filename, primaryid,
           ingest_order < max(ingest_order) OVER (PARTITION BY primaryid) AS has_later
    FROM demo
    UNION ALL
    SELECT 'drug', filename, primaryid,
           drug_seq IS NOT NULL
               AND ingest_order < max(ingest_order) OVER (PARTITION BY primaryid, drug_seq)
    FROM drug
    UNION ALL SELECT 'ther', filename, primaryid, false FROM ther
    UNION ALL SELECT 'rpsr', filename, primaryid, false FROM rpsr
)
LEFT JOIN (SELECT DISTINCT primaryid FROM unique_all_case) listed USING (primaryid)
GROUP BY table_name, filename
