"""Discover the named queries and load their equivalent SQL statements."""

import inspect
from collections.abc import Callable, Mapping
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

AREAS = [
    "ingest",
    "messages",
    "tracks",
    "features",
    "exploration",
    "monitoring",
    "modelling",
    "streams",
]
_USES_PREFIX = "-- uses: "


def get_area_queries(area: str) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in an area's `queries` module, keyed by name."""
    module = import_module(f"{__package__}.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the queries from all areas, keyed by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }


def load_sql_statements() -> dict[str, str]:
    """Load each `.sql` file as a runnable DuckDB query over the input tables, keyed by name."""
    sql_by_name = _read_sql_files()
    return {
        name: _prepend_dependency_ctes(sql, sql_by_name)
        for name, sql in sql_by_name.items()
    }


def resolve_sql(sql: str) -> str:
    """Inline the `.sql` files listed in a `-- uses: first, second` directive as CTEs."""
    return _prepend_dependency_ctes(sql, _read_sql_files())


def _read_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for area in AREAS
        for file in resources.files(f"{__package__}.{area}").iterdir()
        if file.name.endswith(".sql")
    }


def _prepend_dependency_ctes(sql: str, sql_by_name: Mapping[str, str]) -> str:
    """Prepend a statement's dependencies as CTEs, deduplicated and in dependency order.

    `-- uses: other AS name` substitutes `other` wherever the dependencies reference `name`.
    """
    ctes: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for name, source in _parse_dependencies(statement).items():
            if name in ctes:
                continue
            if any(
                alias != target
                for alias, target in _parse_dependencies(sql_by_name[source]).items()
            ):
                ctes[name] = _prepend_dependency_ctes(sql_by_name[source], sql_by_name)
            else:
                collect_dependencies(sql_by_name[source])
                ctes[name] = sql_by_name[source]

    collect_dependencies(sql)
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql})" if ctes else sql


def _parse_dependencies(sql: str) -> dict[str, str]:
    lines = [
        line.removeprefix(_USES_PREFIX)
        for line in sql.splitlines()
        if line.startswith(_USES_PREFIX)
    ]
    entries = [entry.split(" AS ") for line in lines for entry in line.split(", ")]
    return {entry[-1]: entry[0] for entry in entries}
