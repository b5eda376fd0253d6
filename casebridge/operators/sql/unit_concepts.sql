-- Weight unit codes and their concepts.
SELECT * FROM (VALUES ('LBS', 8739), ('KG', 9529), ('GMS', 8504)) codes (wt_cod, unit_concept_id)
