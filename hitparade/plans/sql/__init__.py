"""Independent SQL statements of what several jobs return, used to test them.

Each ``<name>.sql`` file states a job's result in plain SQL over the stored
tables, registered as views under their table names. A file may embed another
statement as a subquery by writing ``@other_name@``.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def statement(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"@([a-z_]+)@", lambda m: "(" + statement(m.group(1)) + ")", text)
