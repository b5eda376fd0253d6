-- Every therapy episode with its duration cleaned and converted to days.
WITH unmarked AS (
    SELECT *,
           regexp_replace(regexp_replace(dur, if(dur LIKE '%>%', '>', '<'), ''), '\t', '') AS bare,
           trim(dur_cod, ' ') AS code
    FROM ther
),
cleaned AS (
    SELECT * EXCLUDE (bare, code),
           CASE WHEN translate(bare, '012345678', '999999999')
                     IN ('9-9', '9-99', '99-99', '9.9-9', '9-9.9')
                THEN ltrim(printf('%.2f', list_avg(split(bare, '-')::DOUBLE[])), '0')
                ELSE trim(bare, ' ')
           END AS dur_clean,
           CASE WHEN code = 'Y' OR code LIKE 'YEAR%' OR code LIKE 'YR%' THEN 'YR'
                WHEN code LIKE 'MO%' THEN 'MON'
                WHEN code LIKE 'WEEK%' OR code LIKE 'WK%' THEN 'WK'
                WHEN code = 'D' OR code LIKE 'DA%' THEN 'DAY'
                WHEN code LIKE 'HR%' OR code LIKE 'HOUR%' THEN 'HR'
                WHEN code[:3] IN ('MIN', 'SEC') THEN code[:3]
                ELSE code
           END AS dur_unit
    FROM unmarked
),
in_seconds AS (
    SELECT cleaned.*,
           CASE WHEN regexp_full_match(dur_clean, '[0-9]+(\.[0-9]+)?')
                THEN try_cast(split_part(dur_clean, '.', 1) AS BIGINT)::HUGEINT * unit.seconds
                     + list_reduce(
                         [0] || regexp_extract_all(reverse(split_part(dur_clean, '.', 2)), '[0-9]')
                             ::BIGINT[],
                         lambda carry, digit: (digit * unit.seconds + carry) // 10
                     )
           END AS seconds
    FROM cleaned
    LEFT JOIN (
        VALUES ('YR', 365 * 86400), ('MON', 30 * 86400), ('WK', 7 * 86400),
               ('DAY', if($convert_day_unit, 86400, NULL)), ('HR', 3600), ('MIN', 60), ('SEC', 1)
    ) unit (dur_unit, seconds) USING (dur_unit)
)
SELECT * EXCLUDE (seconds), try_cast((seconds + 43200) // 86400 AS INT) AS duration_days
FROM in_seconds
