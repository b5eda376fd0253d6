-- Each person's sets of drugs, grown one drug at a time while they are frequent.
WITH RECURSIVE everyone AS (
    SELECT count(DISTINCT person_id) AS n FROM person_drugs
),
taken AS (
    SELECT person_id, drug_concept_id AS drug, (SELECT n FROM everyone) AS n,
           count(*) OVER (PARTITION BY drug_concept_id) AS takers
    FROM person_drugs
),
held (person_id, members, by_chance, persons, n) AS (
    SELECT person_id, [drug], takers / n, takers, n FROM taken
    UNION ALL
    SELECT h.person_id, list_append(members, drug), by_chance * takers / h.n,
           count(*) OVER (PARTITION BY members, drug), h.n
    FROM held h JOIN taken t ON t.person_id = h.person_id AND drug > members[-1]
    WHERE len(members) < 5 AND persons >= 3 AND persons * 1000 >= h.n
)
SELECT array_to_string(members, ',') AS drugs, len(members)::INT AS drug_count, persons,
       persons / n AS support, support / min(by_chance) AS lift
FROM held
WHERE len(members) >= 2 AND persons >= 3 AND persons * 1000 >= n
GROUP BY members, persons, n
