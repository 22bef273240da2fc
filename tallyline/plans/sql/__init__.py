"""Reference SQL (DuckDB dialect) stating what several table queries return.

Each file computes one result over views named like the line tables
(``access_lines``, ``error_lines``, ``text_lines``, ``item_lines``,
``source_files``). The co-occurrence files use the literal window definition
(each position paired with the later positions before its item's next
occurrence), independent of the suffix rule the Spark operators use, so they
check it. Tests run them against the Spark queries.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
