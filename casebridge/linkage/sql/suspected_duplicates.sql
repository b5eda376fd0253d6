-- All pairs within each date, sex and country, kept if drugs and events overlap.
WITH reports AS (
    SELECT d.*,
           (SELECT list_distinct(list(standard_concept_id))
            FROM standard_combined_drug_mapping WHERE primaryid = d.primaryid) AS drugs,
           (SELECT list_distinct(list(outcome_concept_id))
            FROM standard_case_outcome WHERE primaryid = d.primaryid) AS events
    FROM standard_demo d
    WHERE regexp_full_match(event_dt, '[0-9]{8}')
)
SELECT a.primaryid AS primaryid_a, b.primaryid AS primaryid_b,
       len(list_intersect(a.drugs, b.drugs)) / nullif(list_unique(a.drugs || b.drugs), 0)
           AS drug_overlap,
       len(list_intersect(a.events, b.events)) / nullif(list_unique(a.events || b.events), 0)
           AS event_overlap
FROM reports a JOIN reports b USING (event_dt, sex, occr_country)
WHERE a.primaryid < b.primaryid AND a.caseid <> b.caseid AND (a.age = b.age) IS NOT false
  AND drug_overlap >= 0.5 AND event_overlap >= 0.5
