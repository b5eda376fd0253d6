-- Observed and expected persons for two drugs and an event.
WITH triples AS (
    SELECT person_id, x.drug_concept_id AS drug_a, y.drug_concept_id AS drug_b, event_concept_id
    FROM person_pairs x JOIN person_drugs y USING (person_id)
    WHERE drug_a < drug_b
),
shares AS (
    SELECT t.*, exposed,
           coalesce((x.a - observed) / nullif(x.a + x.b - exposed, 0), 0) AS fa,
           coalesce((y.a - observed) / nullif(y.a + y.b - exposed, 0), 0) AS fb,
           coalesce((x.c - y.a + observed) / nullif(x.c + x.d - y.a - y.b + exposed, 0), 0) AS f0
    FROM (
        SELECT drug_a, drug_b, event_concept_id, count(*) AS observed
        FROM triples GROUP BY ALL HAVING observed >= 5
    ) t
    JOIN (SELECT drug_a, drug_b, count(DISTINCT person_id) AS exposed FROM triples GROUP BY ALL)
        USING (drug_a, drug_b)
    JOIN pair_counts x ON x.drug_concept_id = drug_a AND x.event_concept_id = t.event_concept_id
    JOIN pair_counts y ON y.drug_concept_id = drug_b AND y.event_concept_id = t.event_concept_id
)
SELECT drug_a, drug_b, event_concept_id, observed, exposed,
       exposed * CASE WHEN 1 IN (f0, fa, fb) THEN 1
                      ELSE 1 - 1 / (greatest(f0 / (1 - f0), fa / (1 - fa))
                                    + greatest(f0 / (1 - f0), fb / (1 - fb)) - f0 / (1 - f0) + 1)
                 END AS expected,
       (observed + 0.5) / (expected + 0.5) AS shrunk_ratio,
       log2(shrunk_ratio) - 1.96 / (ln(2) * sqrt(observed)) AS omega_low
FROM shares
