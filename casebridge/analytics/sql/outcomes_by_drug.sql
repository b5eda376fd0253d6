-- Each drug's persons by outcome.
SELECT drug_concept_id,
       count(DISTINCT d.person_id) AS persons,
       count(DISTINCT d.person_id) FILTER (observation_concept_id IS NOT NULL) AS serious,
       count(DISTINCT d.person_id) FILTER (observation_concept_id = 4306655) AS died,
       count(DISTINCT d.person_id) FILTER (observation_concept_id = 40483553) AS life_threatening,
       count(DISTINCT d.person_id) FILTER (observation_concept_id = 8715) AS hospitalized,
       count(DISTINCT d.person_id) FILTER (observation_concept_id = 37420519) AS disabled,
       serious / persons AS serious_share,
       died / persons AS death_share
FROM person_drugs d
LEFT JOIN observation_facts o ON o.person_id = d.person_id AND qualifier_concept_id = 44803440
GROUP BY drug_concept_id
