"""Reference SQL for checking the operators against an independent engine.

Each ``<name>.sql`` file beside the operators states one query's result in
DuckDB SQL over the source tables (registered as views under their table
names). Queries built on the fact table read a relation ``fct``, defined by
``incidents.sql``; ``compose`` puts the two together and substitutes the
parameters. The operators never use these files; tests compare against them.
"""

from __future__ import annotations

import re
from pathlib import Path

from blotter.functions import rules as taxonomy
from blotter.functions.labels import OFFENSE_TITLE_RULES

HERE = Path(__file__).parent

BASE = "incidents"


def _first_match(rules: str, label: str) -> str:
    """A rule list of the taxonomy as a ``CASE`` over ``label``; NULL where no rule matches."""
    if rules == "OFFENSE_TITLE_RULES":
        steps = [(f"regexp_matches({label}, {_literal(pattern)})", title) for pattern, title in OFFENSE_TITLE_RULES]
    else:
        steps = [(" OR ".join(f"contains({label}, {_literal(k)})" for k in keywords), value)
                 for value, keywords in getattr(taxonomy, rules)]
    return "CASE " + " ".join(f"WHEN {test} THEN {_literal(value)}" for test, value in steps) + " END"


def sql_text(name: str) -> str:
    """A file's SQL, with every ``{RULES: label}`` written out from the rule list of that name."""
    return re.sub(r"\{(\w+_RULES): ([^}]+)\}", lambda m: _first_match(m[1], m[2]), (HERE / f"{name}.sql").read_text())


def _literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("'", "''") + "'"


def needs(body: str) -> list[str]:
    """Other reference queries a file reads, from a ``-- needs: a, b`` line."""
    for line in body.splitlines():
        if line.startswith("-- needs:"):
            return [n.strip() for n in line[len("-- needs:"):].split(",") if n.strip()]
    return []


def _with_needs(name: str) -> str:
    """A query's SQL with the queries it needs (other than the fact table) as CTEs."""
    body = sql_text(name)
    deps = [d for d in needs(body) if d != BASE]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_with_needs(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def compose(name: str, as_of: str, **params) -> str:
    """A single DuckDB statement for ``name`` with ``:as_of`` and ``:param`` filled in.

    The fact table is the CTE ``fct``; each query named on a ``-- needs:`` line
    becomes a CTE of its own name.
    """
    body = sql_text(name)
    if name == BASE:
        body = _with_needs(BASE)
    elif "fct" in body or needs(body):
        ctes = [f"fct AS (\n{_with_needs(BASE)}\n)"]
        ctes += [f"{dep} AS (\n{sql_text(dep)}\n)" for dep in needs(body)]
        body = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body}\n)"
    for key in sorted(params, key=len, reverse=True):
        body = body.replace(f":{key}", _literal(params[key]))
    return body.replace(":as_of", f"TIMESTAMP '{as_of}'")
