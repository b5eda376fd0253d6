-- The sources of retained reports.
SELECT * FROM rpsr WHERE primaryid IN (SELECT primaryid FROM unique_all_case)
