-- The census after both batches of a backfill.
SELECT table_name, coalesce(concept_id, 0) AS concept_id,
       count(*) AS row_count,
       count(DISTINCT person_id) AS persons,
       count(*) FILTER (loaded_day = '0001-01-01') AS undated,
       max(loaded_day) AS latest_date
FROM (
    SELECT * FROM within(early_reports, accepted_rows)
    UNION ALL SELECT * FROM without(early_reports, accepted_rows)
)
GROUP BY ALL
