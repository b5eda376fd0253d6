-- A loaded batch counted by table and concept, with the totals that corrections affect.
SELECT table_name, coalesce(concept_id, 0) AS concept_id,
       count(*) AS row_count,
       count(DISTINCT person_id) AS persons,
       count(*) FILTER (loaded_day = '0001-01-01') AS undated,
       max(loaded_day) AS latest_date,
       coalesce(sum(amount), 0)::BIGINT AS value_sum,
       count(route) AS routed
FROM accepted_rows
GROUP BY ALL
