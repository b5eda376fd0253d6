-- The edges after a backfill, with the loaded person and concept at each end.
WITH shifts AS (
    SELECT 2 AS batch, domain, count(*) AS shift
    FROM within(early_reports, accepted_rows)
    JOIN (VALUES ('drug_exposure', 13), ('condition_occurrence', 19), ('observation', 27))
        domains (table_name, domain) USING (table_name)
    GROUP BY domain
)
SELECT e.* REPLACE (
           fact_id_1 + coalesce(origin.shift, 0) AS fact_id_1,
           fact_id_2 + coalesce(destination.shift, 0) AS fact_id_2,
           coalesce(concept_id_1, 0) AS concept_id_1,
           coalesce(concept_id_2, 0) AS concept_id_2
       )
FROM (
    SELECT 1 AS batch, * FROM within(early_reports, staged_edges)
    UNION ALL SELECT 2, * FROM without(early_reports, staged_edges)
) e
LEFT JOIN shifts origin ON origin.batch = e.batch AND origin.domain = domain_concept_id_1
LEFT JOIN shifts destination
    ON destination.batch = e.batch AND destination.domain = domain_concept_id_2
WHERE person_id_1 IS NOT NULL AND person_id_2 IS NOT NULL
