-- The persons whose rows differ between the cases as they stood at the cutoff and the whole input.
SELECT table_name, person_id,
       sum(in_old)::BIGINT AS old_rows, sum(in_new)::BIGINT AS new_rows,
       sum(greatest(in_old - in_new, 0))::BIGINT AS removed_rows,
       sum(greatest(in_new - in_old, 0))::BIGINT AS added_rows
FROM (
    SELECT table_name, person_id, content,
           count(*) FILTER (is_old) AS in_old, count(*) FILTER (NOT is_old) AS in_new
    FROM (
        SELECT true AS is_old, * FROM retaining(early_versions, loaded_contents)
        UNION ALL SELECT false, * FROM loaded_contents
    )
    GROUP BY ALL
)
GROUP BY table_name, person_id
HAVING removed_rows + added_rows > 0
