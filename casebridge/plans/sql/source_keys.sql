-- Each delivered drug row's line key.
SELECT ingest_order, primaryid, drug_seq, as_id(primaryid || drug_seq) AS line_key FROM drug
