-- Each delivered event date beside its repair.
SELECT ingest_order, event_dt, event_dt_repaired
FROM demo LEFT JOIN event_date_repairs USING (event_dt)
