-- Each therapy episode's stated duration in whole days.
SELECT primaryid, dsg_drug_seq, dur, dur_cod, duration_days FROM episode_durations
