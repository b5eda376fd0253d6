"""Lookups in small static code lists, implemented as map literals to avoid a join."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_element_at

from casebridge.concepts import ROUTES
from casebridge.functions.text import ascii_upper


def _to_sql_literal(value: str | int | Decimal) -> str:
    return repr(value) if isinstance(value, str) else str(value)


def decode(code: Column, mapping: Mapping) -> Column:
    """Look up ``code`` in the constant ``mapping``, returning null if there is no exact match."""
    entries = ", ".join(
        _to_sql_literal(item) for entry in mapping.items() for item in entry
    )
    return try_element_at(expr(f"map({entries})"), code)


def route_concept(route: Column, ignore_case: bool = False) -> Column:
    """Map a route of administration to its concept id, or null if the spelling is unknown."""
    if ignore_case:
        return decode(
            ascii_upper(route),
            {spelling.upper(): concept for spelling, concept in ROUTES.items()},
        )
    return decode(route, ROUTES)
