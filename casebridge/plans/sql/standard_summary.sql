-- Rows, reports and cases of each standard table.
WITH stored AS (
    SELECT 'standard_demo' AS table_name, primaryid, caseid FROM standard_demo
    UNION ALL SELECT 'standard_drug', primaryid, caseid FROM standard_drug
    UNION ALL SELECT 'standard_reac', primaryid, caseid FROM standard_reac
    UNION ALL SELECT 'standard_outc', primaryid, caseid FROM standard_outc
    UNION ALL SELECT 'standard_rpsr', primaryid, caseid FROM standard_rpsr
    UNION ALL SELECT 'standard_ther', primaryid, caseid FROM standard_ther
    UNION ALL SELECT 'standard_indi', primaryid, caseid FROM standard_indi
)
SELECT 'standard_' || name AS table_name,
       count(s.table_name) AS row_count,
       count(DISTINCT s.primaryid) AS reports,
       count(DISTINCT s.caseid) AS cases,
       row_count - count(s.caseid) AS rows_without_case,
       row_count - count(listed.primaryid) AS rows_not_retained
FROM unnest(['demo', 'drug', 'reac', 'outc', 'rpsr', 'ther', 'indi']) names (name)
LEFT JOIN stored s ON s.table_name = 'standard_' || name
LEFT JOIN (SELECT DISTINCT primaryid FROM unique_all_case) listed USING (primaryid)
GROUP BY name
