"""The queries' results stated in plain SQL, for DuckDB, with the datasets as views.

The statements favour being obviously right over being fast. A line `-- Not stated: a, b` names
the columns that a statement leaves out, such as file names and predictions. `-- Estimated: a, b`
names the counts that it gives exactly and the query only estimates.
"""

import re
from importlib.resources import files


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def list_sql_queries() -> list[str]:
    """The names of the queries that have a statement."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name[:-4] for name in names if name.endswith(".sql") and name[0] != "_"
    )


def get_sql_statement(name: str) -> str:
    """A query's statement, complete with the definitions that all statements share."""
    return (
        f"WITH {_read_sql_file('_definitions')}SELECT * FROM (\n{_read_sql_file(name)})"
    )


def _parse_column_annotation(name: str, label: str) -> list[str]:
    note = re.search(rf"^-- {label}: (.+)$", _read_sql_file(name), re.MULTILINE)
    return note[1].split(", ") if note else []


def get_omitted_columns(name: str) -> list[str]:
    """The columns of a query that its statement leaves out."""
    return _parse_column_annotation(name, "Not stated")


def get_approximate_columns(name: str) -> list[str]:
    """The columns of a query that need only be near its statement's."""
    return _parse_column_annotation(name, "Estimated")
