-- Each therapy episode's duration and unit beside their cleaned forms.
SELECT primaryid, dsg_drug_seq, dur, dur_cod, dur_clean, dur_unit FROM episode_durations
