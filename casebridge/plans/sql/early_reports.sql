-- The reports of a backfill's first batch.
SELECT DISTINCT primaryid FROM demo WHERE fda_dt < '20190101'
