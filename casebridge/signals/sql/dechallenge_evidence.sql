-- Per suspect drug and event, the reports by dechallenge and rechallenge.
SELECT standard_concept_id AS drug_concept_id, outcome_concept_id AS event_concept_id,
       count(DISTINCT primaryid) AS reports,
       count(DISTINCT primaryid) FILTER (role_cod = 'PS') AS primary_suspect,
       count(DISTINCT primaryid) FILTER (dechal = 'Y') AS dechallenge_positive,
       count(DISTINCT primaryid) FILTER (dechal IN ('Y', 'N')) - dechallenge_positive
           AS dechallenge_negative,
       count(DISTINCT primaryid) FILTER (rechal = 'Y') AS rechallenge_positive,
       dechallenge_positive / nullif(dechallenge_positive + dechallenge_negative, 0)
           AS dechallenge_rate
FROM standard_drug JOIN standard_case_outcome USING (primaryid)
WHERE role_cod IN ('PS', 'SS')
  AND standard_concept_id IS NOT NULL AND outcome_concept_id IS NOT NULL
GROUP BY standard_concept_id, outcome_concept_id
