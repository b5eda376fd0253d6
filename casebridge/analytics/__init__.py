"""Descriptive reports and derived CDM tables."""
