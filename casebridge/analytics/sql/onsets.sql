-- Days from a person's first start of each drug to each of their events.
SELECT person_id, drug_concept_id, event_concept_id, (observation_date - started)::INT AS onset
FROM person_drugs JOIN person_events USING (person_id)
WHERE onset BETWEEN 0 AND 3650
