"""DuckDB reference SQL that the tests use to validate the results of some corpus queries."""

from pathlib import Path


def load_sql(name: str) -> str:
    """Load ``<name>.sql`` from this directory. The SQL expects views named after corpus tables."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
