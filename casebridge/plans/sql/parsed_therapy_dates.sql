-- Each therapy episode's date texts beside their dates.
SELECT primaryid, dsg_drug_seq, start_dt, end_dt,
       as_date(start_dt)::VARCHAR AS start_date, as_date(end_dt)::VARCHAR AS end_date
FROM ther
