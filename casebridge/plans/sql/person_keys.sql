-- Each delivered case id beside its person id.
SELECT ingest_order, caseid, as_id(caseid) AS person_id, person_id::VARCHAR AS person_source_value
FROM demo
