-- Each measurement in kilograms.
SELECT person_id,
       value_as_number::DECIMAL(28, 6)
           * CASE unit_concept_id WHEN 9529 THEN 1 WHEN 8739 THEN 0.45359237 WHEN 8504 THEN 0.001
             END AS kg
FROM measurement_facts
