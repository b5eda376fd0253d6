-- Each unmapped name against all mapped names of about its length.
WITH names AS (
    SELECT as_name(drugname) AS name, standard_concept_id AS concept, count(*) AS lines
    FROM standard_drug
    WHERE name IS NOT NULL
    GROUP BY ALL
),
-- DuckDB's levenshtein counts bytes, so each wider character is swapped for an unused narrow one.
alphabet AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS wide
    FROM (SELECT unnest(regexp_extract_all(name, '[^[:ascii:]]')) AS letter FROM names)
),
spelled AS MATERIALIZED (
    SELECT *, translate(name, (SELECT wide FROM alphabet), 'abcdefghijklmnopqrstuvwxyz') AS narrow
    FROM names
),
near AS (
    SELECT u.name, m.name AS matched_name, m.concept AS suggested_concept_id,
           levenshtein(u.narrow, m.narrow)::INT AS distance
    FROM spelled u
    JOIN spelled m ON length(u.name) BETWEEN length(m.name) - 2 AND length(m.name) + 2
    WHERE u.concept IS NULL AND m.concept IS NOT NULL AND distance <= 2
    QUALIFY row_number() OVER (
        PARTITION BY u.name ORDER BY distance, m.lines DESC, m.concept, m.name
    ) = 1
)
SELECT name AS drug_name, lines AS unmapped_lines, matched_name, suggested_concept_id, distance
FROM names LEFT JOIN near USING (name)
WHERE concept IS NULL
