-- Each case's current report before the cutoff.
SELECT * FROM versions_by_period WHERE is_early
