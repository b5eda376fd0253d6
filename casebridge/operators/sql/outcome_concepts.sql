-- Patient outcome codes and their concepts.
SELECT *
FROM (
    VALUES ('DE', 4306655), ('LT', 40483553), ('HO', 8715), ('DS', 37420519), ('CA', 4029540),
           ('RI', 4191370), ('OT', 9177)
) codes (outc_code, outc_concept_id)
