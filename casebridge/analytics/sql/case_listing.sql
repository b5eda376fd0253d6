-- Each person with the lists of their concepts.
SELECT p.*,
       (SELECT min(observation_date)::VARCHAR FROM observation_facts WHERE person_id = p.person_id)
           AS event_date,
       coalesce(list(concept ORDER BY concept) FILTER (kind = 13), []) AS drugs,
       coalesce(list(concept ORDER BY concept) FILTER (kind = 19), []) AS indications,
       coalesce(list(concept ORDER BY concept) FILTER (kind = 44788367), []) AS events,
       coalesce(list(concept ORDER BY concept) FILTER (kind = 44803440), []) AS outcomes
FROM person_demographics p
LEFT JOIN (
    SELECT person_id, 13 AS kind, drug_concept_id AS concept FROM exposure_facts
    UNION SELECT person_id, 19, condition_concept_id FROM condition_facts
    UNION SELECT person_id, qualifier_concept_id, observation_concept_id FROM observation_facts
) f ON f.person_id = p.person_id AND concept IS NOT NULL
GROUP BY p.person_id, gender_concept_id, year_of_birth, country
