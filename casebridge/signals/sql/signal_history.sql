-- Each pair's counts among all persons known by the end of a quarter that added to it.
WITH arrived AS (
    SELECT p.*, strftime(day, '%Y') || 'Q' || quarter(day) AS arrival
    FROM person_pairs p
    JOIN (SELECT person_id, min(as_date(fda_dt)) AS day FROM dated_reports GROUP BY ALL)
        USING (person_id)
    WHERE day IS NOT NULL
),
known AS (
    SELECT arrived.*, receipt_quarter
    FROM arrived
    JOIN (SELECT DISTINCT arrival AS receipt_quarter FROM arrived) ON arrival <= receipt_quarter
),
steps AS (
    SELECT drug_concept_id, event_concept_id, receipt_quarter, observed,
           takers * affected / everyone AS expected,
           log2((observed + 0.5) / (expected + 0.5))
               - 3.3 * pow(observed + 0.5, -0.5) - 2 * pow(observed + 0.5, -1.5) AS ic_low
    FROM (
        SELECT drug_concept_id, event_concept_id, receipt_quarter, count(*) AS observed
        FROM known
        GROUP BY ALL
        HAVING observed >= 3 AND bool_or(arrival = receipt_quarter)
    )
    JOIN (
        SELECT drug_concept_id, receipt_quarter, count(DISTINCT person_id) AS takers
        FROM known GROUP BY ALL
    ) USING (drug_concept_id, receipt_quarter)
    JOIN (
        SELECT event_concept_id, receipt_quarter, count(DISTINCT person_id) AS affected
        FROM known GROUP BY ALL
    ) USING (event_concept_id, receipt_quarter)
    JOIN (SELECT receipt_quarter, count(DISTINCT person_id) AS everyone FROM known GROUP BY ALL)
        USING (receipt_quarter)
)
SELECT *,
       receipt_quarter IS NOT DISTINCT FROM min(receipt_quarter) FILTER (ic_low > 0)
           OVER (PARTITION BY drug_concept_id, event_concept_id) AS first_signal
FROM steps
