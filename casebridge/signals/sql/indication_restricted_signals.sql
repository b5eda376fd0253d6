-- The two-by-two table of each drug and event within a condition.
SELECT *,
       if(b * c * d > 0, a * d / (b * c), NULL) AS ror,
       if(b * c * d > 0, ror / exp(1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)), NULL) AS ror_low
FROM (
    SELECT DISTINCT condition_concept_id, drug_concept_id, event_concept_id,
           count(*) OVER (PARTITION BY condition_concept_id, drug_concept_id, event_concept_id)
               AS a,
           count(DISTINCT person_id) OVER (PARTITION BY condition_concept_id, drug_concept_id) - a
               AS b,
           count(DISTINCT person_id) OVER (PARTITION BY condition_concept_id, event_concept_id) - a
               AS c,
           count(DISTINCT person_id) OVER (PARTITION BY condition_concept_id) - a - b - c AS d
    FROM person_treatments JOIN person_events USING (person_id)
)
WHERE a >= 3
