-- Every reported route that has a concept.
SELECT DISTINCT route, route_concept_id
FROM (SELECT DISTINCT route FROM drug)
JOIN (VALUES $routes) known (spelling, route_concept_id)
  ON route = spelling
  OR $ignore_route_case AND length(route) = length(spelling) AND as_name(route) = upper(spelling)
