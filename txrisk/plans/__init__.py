"""Jobs: each takes a session and the folder holding the tables.

The ``.sql`` files beside these modules state, in DuckDB SQL over the same
tables, what several jobs return; the tests compare the jobs with them.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The DuckDB SQL that states what job ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
