-- The therapy episodes of retained reports.
SELECT * FROM ther WHERE primaryid IN (SELECT primaryid FROM unique_all_case)
