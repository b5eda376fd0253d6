-- Quartiles of the onsets per drug and event.
SELECT drug_concept_id, event_concept_id, count(*) AS persons, min(onset) AS min_days,
       quantile_cont(onset, 0.25) AS q1_days, quantile_cont(onset, 0.5) AS median_days,
       quantile_cont(onset, 0.75) AS q3_days, max(onset) AS max_days
FROM onsets
GROUP BY ALL
HAVING persons >= 3
