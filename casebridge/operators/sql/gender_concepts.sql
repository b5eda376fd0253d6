-- Sex codes and their concepts.
SELECT *
FROM (VALUES ('F', 8532), ('M', 8507), ('UNK', 8551), ('NS', 8521)) codes (sex, gender_concept_id)
