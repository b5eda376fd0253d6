-- Every reported or curated age text, repaired and read as a whole number.
SELECT age,
       CASE WHEN age LIKE '.%' THEN '0' || age
            WHEN age LIKE '-%' THEN NULL
            WHEN regexp_matches(age, '^(0[0-9]|[[:space:]])') THEN age[2:]
            WHEN NOT regexp_matches(age, '[[:alpha:],]') THEN age
       END AS age_clean,
       try_cast(regexp_extract(age_clean, '^ *([0-9]{1,6})(\.[0-9]*)? *\z', 1) AS INT) AS age_number
FROM (SELECT age FROM demo UNION SELECT age FROM unique_all_casedemo)
