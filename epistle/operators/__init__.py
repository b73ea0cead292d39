"""DataFrame-to-DataFrame operators: extraction, traffic, replies, defects, words, archive housekeeping.

Beside the modules lie DuckDB statements (`<query>.sql`) that state what some
queries return in plain SQL over tables registered under their own names; the
tests compare the Spark operators with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(name: str) -> str:
    """The DuckDB statement stating what query `name` returns."""
    return (_HERE / f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
