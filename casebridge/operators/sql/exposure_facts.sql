-- Numbered exposures, with the line and patient that link them to other facts.
SELECT row_number() OVER (
           ORDER BY person_id, drug_exposure_source_id, drug_source_value, drug_concept_id,
                    drug_exposure_start_date, drug_exposure_end_date, days_supply,
                    route_concept_id, lot_number, route_source_value, dose_unit_source_value
       ) AS drug_exposure_id, *
FROM (
    SELECT as_id(caseid) AS person_id,
           standard_concept_id AS drug_concept_id,
           start_date AS drug_exposure_start_date,
           end_date AS drug_exposure_end_date,
           44787730 AS drug_type_concept_id,
           days_supply,
           route_concept_id,
           lot_num AS lot_number,
           drugname AS drug_source_value,
           route AS route_source_value,
           dose_unit AS dose_unit_source_value,
           l.line_key AS drug_exposure_source_id,
           line,
           person_id || if($isolate_reports, ':' || d.primaryid, '') AS patient
    FROM standard_drug d
    LEFT JOIN drug_lines l ON l.primaryid = d.primaryid AND l.seq = d.drug_seq
    LEFT JOIN line_periods USING (line)
    LEFT JOIN route_readings USING (route)
)
