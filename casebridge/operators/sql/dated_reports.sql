-- Standard reports with their patient, event date and birth year.
SELECT d.*, year_of_birth,
       as_id(caseid) AS person_id,
       person_id || if($isolate_reports, ':' || primaryid, '') AS patient,
       if($repair_all_event_dates, as_date(event_dt_repaired), as_date(event_dt)) AS event_date
FROM standard_demo d
LEFT JOIN event_date_repairs USING (event_dt)
LEFT JOIN birth_year_readings USING (event_dt, age, age_cod)
