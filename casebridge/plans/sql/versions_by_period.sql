-- Each case's current report before the cutoff, and from the cutoff on.
SELECT coalesce(fda_dt < '20190101', false) AS is_early, primaryid, caseid
FROM demo
QUALIFY row_number() OVER (
    PARTITION BY is_early, caseid
    ORDER BY if(length(caseversion) <= 9, as_id(caseversion), NULL) DESC NULLS LAST,
             ingest_order DESC
) = 1
