-- A new era begins after each gap of more than 30 days between starts.
SELECT person_id, condition_concept_id, min(day)::VARCHAR AS era_start,
       max(day)::VARCHAR AS era_end, count(*) AS occurrences
FROM (
    SELECT *,
           count(*) FILTER (gap > 30)
               OVER (PARTITION BY person_id, condition_concept_id ORDER BY day) AS era
    FROM (
        SELECT person_id, condition_concept_id, condition_start_date AS day,
               day - lag(day) OVER (PARTITION BY person_id, condition_concept_id ORDER BY day)
                   AS gap
        FROM condition_facts
        WHERE person_id IS NOT NULL AND condition_concept_id IS NOT NULL AND day IS NOT NULL
    )
)
GROUP BY person_id, condition_concept_id, era
