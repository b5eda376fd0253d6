"""Readers and writers for input tables, source files, stage directories and the CDM target."""
