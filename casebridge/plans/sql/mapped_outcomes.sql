-- Each curated patient outcome beside its concept.
SELECT * FROM standard_case_outcome_category LEFT JOIN outcome_concepts USING (outc_code)
