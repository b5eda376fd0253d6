-- Observed and expected persons for each lot and event.
WITH takers AS (
    SELECT DISTINCT person_id, drug_concept_id, as_name(piece) AS lot, event_concept_id
    FROM (SELECT *, unnest(split(lot_number, ',')) AS piece FROM exposure_facts)
    LEFT JOIN person_events USING (person_id)
    WHERE person_id IS NOT NULL AND drug_concept_id IS NOT NULL AND regexp_matches(piece, '[0-9]')
)
SELECT DISTINCT drug_concept_id, lot, event_concept_id,
       count(*) OVER (PARTITION BY drug_concept_id, lot, event_concept_id) AS observed,
       count(DISTINCT person_id) OVER (PARTITION BY drug_concept_id, lot) AS lot_persons,
       lot_persons * count(DISTINCT person_id) OVER (PARTITION BY drug_concept_id, event_concept_id)
           / count(DISTINCT person_id) OVER (PARTITION BY drug_concept_id) AS expected,
       (observed + 0.5) / (expected + 0.5) AS shrunk_ratio
FROM takers
QUALIFY event_concept_id IS NOT NULL AND observed >= 2
