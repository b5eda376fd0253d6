-- Retained reports per year of receipt and source, with all subtotals.
SELECT coalesce(received, 'all') AS receipt_year, coalesce(code, 'all') AS source_code,
       count(DISTINCT primaryid) AS reports,
       count(DISTINCT primaryid) FILTER (rept_cod = 'EXP') AS expedited
FROM (
    SELECT d.primaryid, rept_cod,
           if(regexp_full_match(fda_dt, '[0-9]{8}'), fda_dt[:4], 'unknown') AS received,
           coalesce(as_name(rpsr_cod), 'none') AS code
    FROM retained_demo d
    LEFT JOIN rpsr s ON s.primaryid = d.primaryid AND as_name(rpsr_cod) IS NOT NULL
)
GROUP BY CUBE (received, code)
HAVING reports > 0
