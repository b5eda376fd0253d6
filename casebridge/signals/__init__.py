"""Signal detection for drug-event pairs that are reported more often than expected by chance."""
