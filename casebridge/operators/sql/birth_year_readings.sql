-- The birth year for each event date, age and age unit that occur together.
SELECT event_dt, age, age_cod, year(birth)::INT AS year_of_birth
FROM (
    SELECT *,
           as_date(event_dt_repaired) - CASE age_cod
               WHEN 'DEC' THEN to_years(if(age_number > 1000, 1000, age_number) * 10)
               WHEN 'YR' THEN to_years(if(age_number > 10000, 10000, age_number))
               WHEN 'MON' THEN to_months(age_number)
               WHEN 'WK' THEN to_days(age_number * 7)
               WHEN 'DY' THEN to_days(age_number)
               WHEN 'HR' THEN to_hours(age_number)
           END AS birth
    FROM (
        SELECT event_dt, age, age_cod FROM demo
        UNION SELECT event_dt, age, age_cod FROM standard_demo
    )
    JOIN age_readings USING (age)
    JOIN event_date_repairs USING (event_dt)
)
WHERE year(birth) >= 1
