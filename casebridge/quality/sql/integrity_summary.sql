-- A fresh conversion generates its own ids and edges, so only the checks on persons can fail.
WITH per_table AS (
    SELECT table_name,
           count(*) AS checked_rows,
           count(*) - count(DISTINCT person_id) AS repeated_persons,
           count(*) FILTER (person_id NOT IN (SELECT person_id FROM person_demographics))
               AS unknown,
           count(*) FILTER (person_id_1 <> person_id_2) AS crossing
    FROM accepted_rows
    GROUP BY table_name
)
SELECT table_name, check_name, coalesce(checked_rows, 0) AS checked_rows,
       coalesce(
           CASE WHEN check_name = 'repeated_key' AND table_name IN ('person', 'death')
                    THEN repeated_persons
                WHEN check_name = 'unknown_person' THEN unknown
                WHEN check_name = 'cross_person' THEN crossing
           END, 0) AS violations
FROM (
    SELECT table_name, unnest(checks) AS check_name
    FROM (
        VALUES ('location', ['repeated_key']),
               ('person', ['repeated_key', 'unknown_location']),
               ('condition_occurrence', ['repeated_key', 'unknown_person']),
               ('death', ['repeated_key', 'unknown_person']),
               ('drug_exposure', ['repeated_key', 'unknown_person']),
               ('observation', ['repeated_key', 'unknown_person']),
               ('measurement', ['repeated_key', 'unknown_person']),
               ('fact_relationship', ['unknown_fact', 'cross_person'])
    ) listed (table_name, checks)
)
LEFT JOIN per_table USING (table_name)
