-- Each drug's five most common indications.
SELECT drug_concept_id, condition_concept_id, count(*) AS persons, count(*) / treated AS share,
       row_number() OVER (
           PARTITION BY drug_concept_id ORDER BY count(*) DESC, condition_concept_id
       )::INT AS place
FROM person_treatments
JOIN (
    SELECT drug_concept_id, count(DISTINCT person_id) AS treated FROM person_treatments GROUP BY ALL
) USING (drug_concept_id)
GROUP BY drug_concept_id, condition_concept_id, treated
QUALIFY place <= 5
