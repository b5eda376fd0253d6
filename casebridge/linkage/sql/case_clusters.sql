-- Each case with the smallest case that it reaches through shared numbers.
WITH RECURSIVE quoted AS (
    SELECT DISTINCT caseid, as_name(written) AS number
    FROM (SELECT caseid, unnest([mfr_num, auth_num]) AS written FROM demo)
    WHERE regexp_matches(written, '[1-9]')
),
reached (caseid, other) AS (
    SELECT DISTINCT caseid, caseid FROM demo
    UNION
    SELECT b.caseid, r.other
    FROM reached r JOIN quoted a ON a.caseid = r.caseid JOIN quoted b ON b.number = a.number
    WHERE r.other < b.caseid
)
SELECT caseid, min(other) AS cluster_id, count(*) OVER (PARTITION BY min(other)) AS cluster_size
FROM reached
GROUP BY caseid
