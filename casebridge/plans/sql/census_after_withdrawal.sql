-- The census of a loaded batch once the withdrawn cases are removed, with the rows that went.
WITH withdrawn AS (
    SELECT as_id(caseid) AS id FROM deleted_cases
),
judged AS (
    SELECT *,
           coalesce(person_id IN (SELECT id FROM withdrawn)
                    OR person_id_1 IN (SELECT id FROM withdrawn)
                    OR person_id_2 IN (SELECT id FROM withdrawn), false) AS removed
    FROM accepted_rows
)
SELECT table_name, coalesce(concept_id, 0) AS concept_id,
       count(*) FILTER (removed) AS removed_rows,
       count(*) FILTER (NOT removed) AS row_count,
       count(DISTINCT person_id) FILTER (NOT removed) AS persons,
       count(*) FILTER (NOT removed AND loaded_day = '0001-01-01') AS undated,
       max(loaded_day) FILTER (NOT removed) AS latest_date
FROM judged
GROUP BY ALL
