-- The last delivery of each retained report.
SELECT * FROM last_deliveries WHERE primaryid IN (SELECT primaryid FROM unique_all_case)
