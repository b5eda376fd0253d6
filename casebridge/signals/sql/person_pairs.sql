-- Every drug of a person beside every event of theirs.
SELECT person_id, drug_concept_id, event_concept_id
FROM person_drugs JOIN person_events USING (person_id)
