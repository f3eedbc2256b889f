"""DuckDB SQL stating what each query returns, over views named like the tables.

One file per query, named after it.  ``{name}`` inside a file stands for the
whole text of ``name.sql`` (a shared prefix such as the current preferences),
so :func:`load` expands it.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
_REF = re.compile(r"\{([a-z_]+)\}")


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def load(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    return _REF.sub(lambda m: load(m.group(1)), text)
