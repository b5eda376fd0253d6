"""Data quality checks for the inputs, data loss during conversion, and the loaded CDM."""
