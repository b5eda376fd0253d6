-- Every reported or curated event date text with its repair.
SELECT event_dt,
       CASE WHEN lead IN (',0', '00', '10', '30', '40', '50', '60', '70', '80', '90', '02', '21')
                THEN '20' || event_dt[3:]
            WHEN regexp_full_match(lead, '0[3-9]') AND event_dt[3:4] = '20'
                THEN event_dt[3:] || lead
            WHEN event_dt LIKE '202%' AND NOT $keep_2020s_dates THEN '201' || event_dt[4:]
            WHEN NOT regexp_full_match(lead, '1[1-8]') THEN event_dt
       END AS event_dt_repaired
FROM (
    SELECT event_dt, event_dt[:2] AS lead
    FROM (SELECT event_dt FROM demo UNION SELECT event_dt FROM unique_all_casedemo)
)
