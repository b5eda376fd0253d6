-- The span of each known person's plausible dates.
SELECT person_id, min(day)::VARCHAR AS period_start, max(day)::VARCHAR AS period_end,
       (max(day) - min(day) + 1)::INT AS period_days, count(*) AS active_days
FROM (
    SELECT person_id, condition_start_date AS day FROM condition_facts
    UNION SELECT person_id, death_date FROM death_facts
    UNION SELECT person_id, drug_exposure_start_date FROM exposure_facts
    UNION SELECT person_id, drug_exposure_end_date FROM exposure_facts
    UNION SELECT person_id, observation_date FROM observation_facts
    UNION SELECT person_id, measurement_date FROM measurement_facts
)
WHERE day BETWEEN '1900-01-01' AND '2099-12-31'
  AND person_id IN (SELECT person_id FROM staged_person)
GROUP BY person_id
