-- Every reported weight text, repaired and read as a number.
SELECT wt,
       CASE WHEN wt LIKE '.%' THEN '0' || wt
            WHEN regexp_matches(wt, '^(0[0-9]|[[:space:]])') THEN wt[2:]
            WHEN regexp_matches(wt, '[[:alpha:],~`/-]') THEN NULL
            WHEN regexp_full_match(wt, '[0-9]+\.') THEN wt || '0'
            WHEN NOT regexp_matches(wt, '[[:space:]]') THEN wt
            ELSE nullif(regexp_extract(wt, '^[0-9]+\.*[0-9]+'), '')
       END AS wt_clean,
       CASE WHEN regexp_full_match(wt_clean, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
            THEN try_cast(wt_clean AS DECIMAL(18, 6))
       END AS wt_number
FROM (SELECT DISTINCT wt FROM demo)
