-- What each batch of a backfill stages, rejects and appends.
WITH counts AS (
    SELECT batch, table_name,
           count(accepted) AS staged_rows,
           count(*) FILTER (NOT accepted) AS rejected_rows,
           count(*) FILTER (accepted) AS appended_rows
    FROM (
        SELECT batch,
               unnest(['location', 'person', 'condition_occurrence', 'death', 'drug_exposure',
                       'observation', 'fact_relationship', 'measurement']) AS table_name
        FROM (VALUES (1), (2)) batches (batch)
    )
    LEFT JOIN (
        SELECT 1 AS batch, * FROM within(early_reports, batch_rows)
        UNION ALL SELECT 2, * FROM without(early_reports, batch_rows)
    ) USING (batch, table_name)
    GROUP BY ALL
)
SELECT * EXCLUDE (has_ids),
       if(has_ids, target_rows - appended_rows + 1, NULL) AS first_id,
       if(has_ids, target_rows, NULL) AS last_id
FROM (
    SELECT *,
           (sum(appended_rows) OVER (PARTITION BY table_name ORDER BY batch))::BIGINT
               AS target_rows,
           appended_rows > 0 AND table_name NOT IN ('person', 'death', 'fact_relationship')
               AS has_ids
    FROM counts
)
