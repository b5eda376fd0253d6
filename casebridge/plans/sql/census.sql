-- A loaded batch counted by table and concept.
SELECT * EXCLUDE (value_sum, routed) FROM census_with_totals
