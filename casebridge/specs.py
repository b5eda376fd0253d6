"""Reference implementations of the jobs, in plain DuckDB SQL over the twelve input tables.

Each file in a package's ``sql`` directory is a single SELECT, written for clarity rather than speed,
and can reference other files by name as tables. The tests compare the Spark jobs' output against them.
In a file, ``$name`` is replaced with a conversion option, and the following macros are expanded:

- ``as_id(text)``, ``as_date(text)``, ``as_name(text)``: parse a key or partial date, or normalize a name.
- ``within(reports, table)``, ``without(reports, table)``: compute ``table`` from only the input rows
  that match ``reports``, or only those that do not.
- ``retaining(cases, table)``: like ``within``, with ``cases`` as the retained-case list.
"""

import re
from dataclasses import asdict
from pathlib import Path
from string import Template, ascii_lowercase, ascii_uppercase

from casebridge.concepts import ROUTES
from casebridge.options import STANDARD_OPTIONS, Options
from casebridge.schemas import INPUT_SCHEMAS

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

_SCALAR_MACROS = {
    "as_id": "CASE WHEN regexp_full_match({0}, '[0-9]+') THEN try_cast({0} AS BIGINT) END",
    "as_date": (
        "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}|[0-9]{{6}}|[0-9]{{8}}') AND {0} >= '0001' "
        "THEN try_strptime(left({0} || '0101', 8), '%Y%m%d')::DATE END"
    ),
    "as_name": f"nullif(translate(trim({{0}}, ' '), '{ascii_lowercase}', '{ascii_uppercase}'), '')",
}
_SCALAR_MACRO_PATTERN = re.compile(rf"\b({'|'.join(_SCALAR_MACROS)})\(([^()]*)\)")
_BATCH_MACRO_PATTERN = re.compile(r"\b(within|without|retaining)\((\w+), (\w+)\)")


def load_spec(name: str, options: Options = STANDARD_OPTIONS) -> str:
    """Return the spec file ``name`` as a self-contained SQL query."""
    return expand_sql(f"SELECT * FROM {name}", options)


def expand_sql(query: str, options: Options = STANDARD_OPTIONS) -> str:
    """Expand the spec file references, options and macros in ``query`` into self-contained SQL."""
    routes = ", ".join(
        f"('{spelling}', {concept})" for spelling, concept in ROUTES.items()
    )
    sql = Template(_prepend_ctes(query)).substitute(asdict(options), routes=routes)
    return _SCALAR_MACRO_PATTERN.sub(
        lambda call: f"({_SCALAR_MACROS[call[1]].format(call[2])})", sql
    )


def _prepend_ctes(query: str, input_ctes: dict[str, str] | None = None) -> str:
    """Prefix ``query`` with a WITH clause defining ``input_ctes`` and every spec file it depends on."""
    ctes = dict(input_ctes or {})

    def add_dependencies(sql: str) -> None:
        for name in re.findall(
            r"(?:FROM|JOIN) (\w+)", _BATCH_MACRO_PATTERN.sub(r"\2", sql)
        ):
            if name in _SQL_FILES and name not in ctes:
                dependency_sql = re.sub(
                    r"(?m)^--.*\n", "", _SQL_FILES[name].read_text()
                )
                add_dependencies(dependency_sql)
                ctes[name] = _BATCH_MACRO_PATTERN.sub(
                    _expand_batch_macro, dependency_sql
                )

    add_dependencies(query)
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    query = _BATCH_MACRO_PATTERN.sub(_expand_batch_macro, query)
    return f"WITH {cte_sql}\nSELECT * FROM ({query})" if ctes else query


def _expand_batch_macro(call: re.Match) -> str:
    macro, reports, table = call.groups()
    join_type = "ANTI" if macro == "without" else "SEMI"
    input_ctes = {
        name: f"SELECT * FROM {name} {join_type} JOIN {reports} USING (primaryid)"
        for name in INPUT_SCHEMAS
    }
    if macro == "retaining":
        input_ctes["unique_all_case"] = f"SELECT primaryid, caseid FROM {reports}"
    return f"({_prepend_ctes(f'SELECT * FROM {table}', input_ctes)})"
