-- The therapy episodes of retained reports, with their line, patient and duration.
SELECT e.*, line, line_key, as_id(caseid) || if($isolate_reports, ':' || e.primaryid, '') AS patient
FROM episode_durations e
LEFT JOIN drug_lines l ON l.primaryid = e.primaryid AND l.seq = e.dsg_drug_seq
WHERE e.primaryid IN (SELECT primaryid FROM unique_all_case)
