-- Per file and field, what the curated demographics do to reported values.
SELECT filename, field_name,
       CASE WHEN NOT EXISTS (SELECT 1 FROM unique_all_casedemo c WHERE c.primaryid = f.primaryid)
                THEN 'unmatched'
            WHEN reported IS NOT DISTINCT FROM overlaid THEN 'same'
            WHEN reported IS NULL THEN 'filled'
            WHEN overlaid IS NULL THEN 'erased'
            ELSE 'changed'
       END AS effect,
       count(*) AS reports
FROM (
    SELECT primaryid, r.filename,
           unnest(['event_dt', 'age', 'sex', 'reporter_country']) AS field_name,
           unnest([r.event_dt, r.age, r.sex, r.reporter_country]) AS reported,
           unnest([s.event_dt, s.age, s.sex, s.reporter_country]) AS overlaid
    FROM retained_demo r JOIN standard_demo s USING (primaryid)
) f
GROUP BY filename, field_name, effect
