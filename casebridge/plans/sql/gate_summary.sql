-- The later reports and the whole input, each checked against the loaded early reports.
WITH candidates AS (
    SELECT 'increment' AS candidate, * FROM without(early_reports, batch_rows)
    UNION ALL SELECT 'cumulative', * FROM batch_rows
),
loaded AS (
    SELECT DISTINCT person_id FROM within(early_reports, staged_person)
),
own AS (
    SELECT DISTINCT candidate, person_id FROM candidates WHERE table_name = 'person'
),
counts AS (
    SELECT t.candidate, t.table_name,
           count(accepted) AS staged_rows,
           count(*) FILTER (NOT accepted) AS null_person,
           count(loaded.person_id) AS already_loaded,
           count(*) FILTER (accepted AND coalesce(loaded.person_id, own.person_id) IS NULL)
               AS unknown_person
    FROM (
        SELECT candidate,
               unnest(['person', 'condition_occurrence', 'death', 'drug_exposure', 'observation',
                       'measurement']) AS table_name
        FROM (VALUES ('increment'), ('cumulative')) names (candidate)
    ) t
    LEFT JOIN candidates c ON c.candidate = t.candidate AND c.table_name = t.table_name
    LEFT JOIN loaded ON loaded.person_id = c.person_id
    LEFT JOIN own ON own.candidate = c.candidate AND own.person_id = c.person_id
    GROUP BY ALL
)
SELECT *, sum(null_person + already_loaded) OVER (PARTITION BY candidate) = 0 AS loadable
FROM counts
