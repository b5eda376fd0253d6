-- The countries of retained reports, numbered in order.
SELECT row_number() OVER (ORDER BY occr_country) AS location_id,
       occr_country AS location_source_value
FROM retained_demo
WHERE occr_country IS NOT NULL
GROUP BY occr_country
