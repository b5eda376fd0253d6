-- The coded drug lines of retained reports.
SELECT * FROM coded_drug_lines WHERE primaryid IN (SELECT primaryid FROM unique_all_case)
