-- Numbered adverse events and outcomes, with the patient that links them to drugs.
SELECT row_number() OVER (ORDER BY as_id(caseid), qualifier, term, concept) AS observation_id,
       as_id(caseid) AS person_id,
       concept AS observation_concept_id,
       observation_date,
       44814721 AS observation_type_concept_id,
       qualifier AS qualifier_concept_id,
       term AS observation_source_value,
       as_id(caseid) || if($isolate_reports, ':' || primaryid, '') AS patient
FROM (
    SELECT primaryid, caseid, outcome_concept_id AS concept, 44788367 AS qualifier, pt AS term
    FROM standard_reac
    UNION ALL
    SELECT primaryid, caseid, outc_concept_id, 44803440, outc_code
    FROM standard_outc LEFT JOIN outcome_concepts USING (outc_code)
    WHERE outc_code IS NOT NULL
)
LEFT JOIN (SELECT patient, min(event_date) AS observation_date FROM dated_reports GROUP BY ALL) d
    ON d.patient = as_id(caseid) || if($isolate_reports, ':' || primaryid, '')
