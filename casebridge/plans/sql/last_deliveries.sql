-- The last delivery of each report.
SELECT * FROM demo WHERE ingest_order IN (SELECT max(ingest_order) FROM demo GROUP BY primaryid)
