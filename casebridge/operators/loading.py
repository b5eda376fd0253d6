"""Row-level transforms for stage three: fill required fields and offset ids past the target's.

Every step is a filter or projection, so appending a batch requires no shuffle.
"""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, nullif

from casebridge.concepts import NO_CONCEPT
from casebridge.functions.codes import decode
from casebridge.functions.dates import missing_date
from casebridge.operators.edges import EDGE_ENDPOINTS
from casebridge.operators.shaping import conform_to_schema
from casebridge.schemas import CDM_TABLES, EDGE_TABLE, LINKED_TABLES


def fill_required_codes(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls with 0, which in the CDM means "no matching concept" or an unknown year."""
    return df.withColumns({name: coalesce(name, lit(NO_CONCEPT)) for name in columns})


def fill_required_dates(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls with the sentinel date 0001-01-01."""
    return df.withColumns({name: coalesce(name, missing_date()) for name in columns})


def defaults_to_null(loaded_df: DataFrame, table_name: str) -> DataFrame:
    """Convert a loaded table's sentinel values back to nulls for analysis."""
    table = CDM_TABLES[table_name]
    code_exprs = {
        column: nullif(column, lit(NO_CONCEPT)) for column in table.required_codes
    }
    date_exprs = {
        column: nullif(column, missing_date()) for column in table.date_columns
    }
    return loaded_df.withColumns(code_exprs | date_exprs)


def offset_ids(df: DataFrame, id_column: str, offset: int | Column) -> DataFrame:
    """Add ``offset`` to ``id_column``, preserving nulls."""
    return df.withColumn(id_column, col(id_column) + offset)


def rebase_location_fk(person: DataFrame, offset: int) -> DataFrame:
    """Shift the ``location_id`` foreign key by the ``offset`` applied to the location table."""
    return offset_ids(person, "location_id", offset)


def rebase_edges(edges: DataFrame, offsets: Mapping[str, int]) -> DataFrame:
    """Shift each edge endpoint's id by the offset of the table it references."""
    offsets_by_domain = {
        CDM_TABLES[name].domain: offsets[name] for name in LINKED_TABLES
    }
    for endpoint in EDGE_ENDPOINTS:
        offset = decode(col(f"domain_concept_id_{endpoint}"), offsets_by_domain)
        edges = offset_ids(edges, f"fact_id_{endpoint}", coalesce(offset, lit(0)))
    return edges


def is_rejected(table_name: str, max_accepted_ids: Mapping[str, int]) -> Column:
    """Return a predicate for staged rows with a null ``person_id``, or edges referencing them.

    ``max_accepted_ids`` holds the highest staged id with a person in each fact table. Staging
    numbers facts without a person last, so an edge is rejected exactly when an endpoint id exceeds
    that maximum or is null.
    """
    if table_name != EDGE_TABLE:
        return isnull("person_id") if CDM_TABLES[table_name].has_person else lit(False)
    exceeds_max_id = [
        (col(f"domain_concept_id_{endpoint}") == CDM_TABLES[fact_table].domain)
        & (col(f"fact_id_{endpoint}") > max_accepted_ids[fact_table])
        for endpoint in EDGE_ENDPOINTS
        for fact_table in LINKED_TABLES
    ]
    return coalesce(reduce(or_, exceeds_max_id), lit(True))


def prepare_rows_for_load(
    accepted_df: DataFrame, table_name: str, offsets: Mapping[str, int]
) -> DataFrame:
    """Conform accepted rows to the target schema, fill required fields and offset ids.

    ``offsets`` holds the last id assigned in each target table. Person ids are case numbers and are
    never offset.
    """
    table = CDM_TABLES[table_name]
    df = conform_to_schema(accepted_df, table.schema)
    df = fill_required_codes(df, table.required_codes)
    df = fill_required_dates(df, table.date_columns)
    if table.id_column:
        return offset_ids(df, table.id_column, offsets[table_name])
    if table_name == "person":
        return rebase_location_fk(df, offsets["location"])
    return rebase_edges(df, offsets) if table_name == EDGE_TABLE else df
