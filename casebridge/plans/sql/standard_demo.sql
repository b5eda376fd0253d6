-- Retained reports under their first curated demographics.
SELECT d.* REPLACE (
           if(overwrites, c.event_dt, coalesce(d.event_dt, c.event_dt)) AS event_dt,
           if(overwrites, c.age, coalesce(d.age, c.age)) AS age,
           if(overwrites, c.sex, coalesce(d.sex, c.sex)) AS sex,
           if(overwrites, c.reporter_country, coalesce(d.reporter_country, c.reporter_country))
               AS reporter_country
       )
FROM retained_demo d
LEFT JOIN (
    SELECT *, NOT $fill_missing_only AS overwrites
    FROM unique_all_casedemo
    QUALIFY row_number() OVER (
        PARTITION BY primaryid ORDER BY event_dt, age, sex, reporter_country
    ) = 1
) c ON c.primaryid = d.primaryid
