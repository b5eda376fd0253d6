-- An era opens at each start that no earlier exposure reaches within 30 days.
WITH spans AS (
    SELECT person_id, drug_concept_id, drug_exposure_start_date AS first_day,
           CASE WHEN drug_exposure_end_date >= first_day THEN drug_exposure_end_date
                WHEN days_supply > 0
                    THEN least(first_day + least(days_supply - 1, 4000000), DATE '9999-12-31')
                ELSE first_day
           END AS last_day
    FROM exposure_facts
    WHERE person_id IS NOT NULL AND drug_concept_id IS NOT NULL AND first_day IS NOT NULL
),
openings AS (
    SELECT DISTINCT person_id, drug_concept_id, first_day AS opened
    FROM spans s
    WHERE NOT EXISTS (
        SELECT 1
        FROM spans e
        WHERE e.person_id = s.person_id AND e.drug_concept_id = s.drug_concept_id
          AND e.first_day < s.first_day AND s.first_day - e.last_day <= 30
    )
)
SELECT s.person_id, s.drug_concept_id, opened::VARCHAR AS era_start,
       max(last_day)::VARCHAR AS era_end, count(*) AS exposures
FROM spans s
ASOF JOIN openings o
    ON o.person_id = s.person_id AND o.drug_concept_id = s.drug_concept_id AND first_day >= opened
GROUP BY ALL
