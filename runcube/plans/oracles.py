"""Reference SQL (DuckDB dialect) stating what several queries return.

Each is written in the plain shape of the question (rank and filter,
conditional counts, self-joins) so that it checks the Spark plans, which use
different strategies. Tables are views named after the Parquet files.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _expand(name: str, raw: dict[str, str], seen: tuple[str, ...] = ()) -> str:
    """SQL of one query with ``{{other}}`` replaced by the other query's SQL."""
    if name in seen:
        raise ValueError(f"circular SQL include: {' -> '.join((*seen, name))}")
    return _INCLUDE.sub(lambda m: _expand(m.group(1), raw, (*seen, name)), raw[name])


def oracle_queries(*extra_dirs: str | Path) -> dict[str, str]:
    """Query name -> SQL text, from the ``.sql`` files beside this module and
    in ``extra_dirs``.

    A file may embed another query as a subquery by writing ``{{name}}``.
    """
    files = sorted(_DIR.glob("*.sql"))
    for d in extra_dirs:
        files += sorted(Path(d).glob("*.sql"))
    raw = {p.stem: p.read_text() for p in files}
    return {name: _expand(name, raw) for name in raw}
