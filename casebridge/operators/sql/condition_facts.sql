-- Numbered conditions, with the line that links them to drugs.
SELECT row_number() OVER (
           ORDER BY person_id, condition_occurrence_source_id, condition_source_value,
                    condition_concept_id, condition_start_date
       ) AS condition_occurrence_id, *
FROM (
    SELECT as_id(caseid) AS person_id,
           coalesce(snomed_indication_concept_id, indication_concept_id) AS condition_concept_id,
           as_date(first_start) AS condition_start_date,
           45905770 AS condition_type_concept_id,
           indi_pt AS condition_source_value,
           line_key AS condition_occurrence_source_id,
           line
    FROM standard_indi i
    LEFT JOIN drug_lines l ON l.primaryid = i.primaryid AND l.seq = i.indi_drug_seq
    LEFT JOIN (SELECT line, min(start_dt) AS first_start FROM retained_episodes GROUP BY line)
        USING (line)
)
