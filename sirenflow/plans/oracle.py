"""DuckDB SQL stating what some jobs return, used to test them.

Each `.sql` file beside this module is named after the job it checks and
reads the tables as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
