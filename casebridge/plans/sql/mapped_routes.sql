-- Each delivered route beside its concept.
SELECT ingest_order, route, route_concept_id FROM drug LEFT JOIN route_readings USING (route)
