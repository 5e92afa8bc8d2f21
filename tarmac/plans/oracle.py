"""Assemble the reference DuckDB SQL of each query with the relations it uses.

Reference queries name silver tables and gold views (``silver_flights``,
``dim_flights`` ...) as if they existed; :func:`oracle_queries` prefixes each
with the needed relations as common table expressions, so the SQL runs over
the five raw feed views alone.
"""

from __future__ import annotations

import re

from tarmac.plans import silver_sql

RELATIONS: dict[str, str] = {
    "silver_flights": silver_sql.SILVER_FLIGHTS,
    "silver_passengers": silver_sql.SILVER_PASSENGERS,
    "silver_baggage": silver_sql.SILVER_BAGGAGE,
    "silver_gate_events": silver_sql.SILVER_GATE_EVENTS,
    "silver_retail": silver_sql.SILVER_RETAIL,
}


def _register_more() -> dict[str, str]:
    """Reference SQL per query name (modules are imported lazily to keep import order simple)."""
    from tarmac.plans import analyses_sql, checks_sql, gold_sql, profiling_sql, reports_sql, tracing_sql

    RELATIONS.update(gold_sql.RELATIONS)
    out: dict[str, str] = {
        "silver_flights": "SELECT * FROM silver_flights",
        "silver_passengers": "SELECT * FROM silver_passengers",
        "silver_baggage": "SELECT * FROM silver_baggage",
        "silver_gate_events": "SELECT * FROM silver_gate_events",
        "silver_retail": "SELECT * FROM silver_retail",
    }
    for module in (gold_sql, checks_sql, reports_sql, analyses_sql, profiling_sql, tracing_sql,):
        out.update(module.QUERIES)
    return out


def _deps(sql: str) -> list[str]:
    return [name for name in RELATIONS if re.search(rf"\b{name}\b", sql)]


def with_relations(sql: str) -> str:
    """``sql`` preceded by the relations it references, in dependency order."""
    ordered: list[str] = []

    def visit(name: str, seen: tuple[str, ...] = ()) -> None:
        if name in ordered or name in seen:
            return
        for dep in _deps(RELATIONS[name]):
            if dep != name:
                visit(dep, seen + (name,))
        ordered.append(name)

    for name in _deps(sql):
        visit(name)
    if not ordered:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{RELATIONS[name]}\n)" for name in ordered)
    own = re.match(r"(?is)^\s*WITH\s+(.*)$", sql)
    if own:
        return f"WITH {ctes},\n{own.group(1)}"
    return f"WITH {ctes}\n{sql}"


def oracle_queries() -> dict[str, str]:
    """Query name to self-contained DuckDB SQL over the raw feed views."""
    return {name: with_relations(sql) for name, sql in _register_more().items()}
