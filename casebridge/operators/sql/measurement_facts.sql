-- Numbered body weights.
SELECT row_number() OVER (
           ORDER BY person_id, event_date, wt_number, unit_concept_id, wt_cod, wt
       ) AS measurement_id,
       person_id,
       3025315 AS measurement_concept_id,
       event_date AS measurement_date,
       44818704 AS measurement_type_concept_id,
       wt_number AS value_as_number,
       unit_concept_id,
       NULL::VARCHAR AS measurement_source_value,
       wt_cod AS unit_source_value,
       wt AS value_source_value
FROM dated_reports
JOIN weight_readings USING (wt)
LEFT JOIN unit_concepts USING (wt_cod)
