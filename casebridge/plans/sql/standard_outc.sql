-- Curated patient outcomes with the smallest case id listed for their report.
SELECT o.*, (SELECT min(caseid) FROM unique_all_case c WHERE c.primaryid = o.primaryid) AS caseid
FROM standard_case_outcome_category o
