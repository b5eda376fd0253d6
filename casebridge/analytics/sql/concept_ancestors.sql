-- Every concept with all above it, from a list of all ways that visit no concept twice.
WITH RECURSIVE listed AS (
    SELECT 'drug' AS hierarchy, concept_id, parent_concept_id FROM drug_hierarchy
    UNION SELECT 'term', concept_id, parent_concept_id FROM term_hierarchy
),
links AS (
    SELECT * FROM listed WHERE concept_id <> parent_concept_id
),
ways AS (
    SELECT DISTINCT hierarchy, [id] AS way
    FROM (SELECT hierarchy, unnest([concept_id, parent_concept_id]) AS id FROM listed)
    WHERE id IS NOT NULL
    UNION ALL
    SELECT w.hierarchy, list_append(way, parent_concept_id)
    FROM ways w JOIN links l ON l.hierarchy = w.hierarchy AND l.concept_id = way[-1]
    WHERE NOT list_contains(way, parent_concept_id)
),
cycles AS (
    SELECT w.hierarchy, list(DISTINCT way[1]) AS on_cycle
    FROM ways w JOIN links l
        ON l.hierarchy = w.hierarchy AND l.concept_id = way[-1] AND l.parent_concept_id = way[1]
    GROUP BY w.hierarchy
)
SELECT hierarchy, way[-1] AS ancestor_concept_id, way[1] AS descendant_concept_id,
       min(len(way) - 1)::INT AS min_levels_of_separation,
       if(bool_or(list_has_any(way, on_cycle)), NULL, max(len(way) - 1))::INT
           AS max_levels_of_separation
FROM ways LEFT JOIN cycles USING (hierarchy)
GROUP BY hierarchy, ancestor_concept_id, descendant_concept_id
