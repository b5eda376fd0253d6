"""Convert adverse-event reports to the OMOP Common Data Model (CDM) and analyze drug safety on Spark."""

from casebridge.options import Options

__all__ = ["Options"]
