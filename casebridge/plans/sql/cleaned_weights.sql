-- Each delivered weight beside its repair and number.
SELECT ingest_order, wt, wt_clean, wt_number FROM demo LEFT JOIN weight_readings USING (wt)
