-- The Mantel-Haenszel odds ratio of each pair, over gender and decade of birth.
WITH members AS (
    SELECT p.*, concat(gender_concept_id, '/', year_of_birth // 10) AS stratum
    FROM person_pairs p LEFT JOIN person_demographics USING (person_id)
),
cells AS (
    SELECT p.drug_concept_id, p.event_concept_id, n,
           coalesce(together, 0) AS joint,
           takers - joint AS drug_only, affected - joint AS event_only
    FROM pair_counts p
    JOIN (
        SELECT stratum, drug_concept_id, count(DISTINCT person_id) AS takers
        FROM members GROUP BY ALL
    ) USING (drug_concept_id)
    JOIN (
        SELECT stratum, event_concept_id, count(DISTINCT person_id) AS affected
        FROM members GROUP BY ALL
    ) USING (stratum, event_concept_id)
    JOIN (SELECT stratum, count(DISTINCT person_id) AS n FROM members GROUP BY ALL) USING (stratum)
    LEFT JOIN (
        SELECT stratum, drug_concept_id, event_concept_id, count(*) AS together
        FROM members GROUP BY ALL
    ) USING (stratum, drug_concept_id, event_concept_id)
    WHERE p.a >= 3
)
SELECT drug_concept_id, event_concept_id, sum(joint)::BIGINT AS observed,
       sum((joint + drug_only) * (joint + event_only) / n) AS expected,
       sum(joint * (n - joint - drug_only - event_only) / n)
           / nullif(sum(drug_only * event_only / n), 0) AS adjusted_ror
FROM cells
GROUP BY ALL
