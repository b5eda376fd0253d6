-- Each event's odds in the women against the men who take a drug.
WITH members AS (
    SELECT p.*, gender_concept_id = 8532 AS is_female
    FROM person_pairs p JOIN person_demographics USING (person_id)
    WHERE gender_concept_id IN (8532, 8507)
)
SELECT * EXCLUDE (a, b, c, d),
       a * d / (b * c) AS odds_ratio,
       odds_ratio / exp(1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS odds_low,
       odds_ratio * exp(1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS odds_high
FROM (
    SELECT drug_concept_id, event_concept_id,
           count(*) FILTER (is_female) AS female_with, women - female_with AS female_without,
           count(*) FILTER (NOT is_female) AS male_with, men - male_with AS male_without,
           female_with + 0.5e0 AS a, female_without + 0.5e0 AS b,
           male_with + 0.5e0 AS c, male_without + 0.5e0 AS d
    FROM members
    JOIN (
        SELECT drug_concept_id,
               count(DISTINCT person_id) FILTER (is_female) AS women,
               count(DISTINCT person_id) FILTER (NOT is_female) AS men
        FROM members GROUP BY ALL
    ) USING (drug_concept_id)
    WHERE women > 0 AND men > 0
    GROUP BY drug_concept_id, event_concept_id, women, men
    HAVING count(*) >= 3
)
