"""DuckDB SQL equivalents of the corpus operators, where possible. Tables are expected as views."""

from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the SQL statement from `<name>.sql`."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
