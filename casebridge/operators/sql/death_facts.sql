-- Deaths, dated by the patient's last therapy end.
SELECT as_id(caseid) AS person_id, as_date(last_end) AS death_date,
       38003566 AS death_type_concept_id
FROM standard_outc
LEFT JOIN (SELECT patient, max(end_dt) AS last_end FROM retained_episodes GROUP BY patient)
    ON patient = as_id(caseid) || if($isolate_reports, ':' || primaryid, '')
WHERE outc_code = 'DE'
