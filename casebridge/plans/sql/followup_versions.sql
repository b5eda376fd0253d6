-- Each case's current report from the cutoff on.
SELECT * FROM versions_by_period WHERE NOT is_early
