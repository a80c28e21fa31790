"""Reference SQL for DuckDB that restates what each query returns.

Each ``<query>.sql`` file lies beside the module that computes the query. A
file whose first line is ``-- with: <base>`` continues the ``WITH`` list of
``<base>.sql`` from the same folder, which holds the billing steps shared by
many queries. The SQL runs over the input tables registered as views under
their own names, and is written independently of the Spark code (different
formulations, integer arithmetic for money) so that agreement between the
two is evidence, not repetition.
"""

from __future__ import annotations

from pathlib import Path

import termbill

_PACKAGE = Path(termbill.__file__).parent
_FOLDERS = (_PACKAGE / "operators", _PACKAGE / "sources")
_BASES = {"billing_base", "csv_base", "csv_deposits"}


def _find(name: str) -> Path:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path
    raise KeyError(name)


def _continued(text: str) -> str:
    """A WITH list as a continuation: comments dropped, ``WITH`` turned into ``,``."""
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).lstrip()
    if not body.upper().startswith("WITH"):
        raise ValueError("a base must start with WITH")
    return "," + body[4:]


def _compose(path: Path) -> str:
    text = path.read_text()
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- with:"):
        return text
    bases = [b.strip() for b in first.split(":", 1)[1].split(",")]
    parts = [_find(bases[0]).read_text()]
    parts += [_continued(_find(b).read_text()) for b in bases[1:]]
    return "\n".join(parts) + "\n" + text


def query_sql(name: str) -> str:
    """The reference SQL of one query."""
    return _compose(_find(name))


def all_queries() -> dict[str, str]:
    """Reference SQL of every query that has one, by query name."""
    out = {}
    for folder in _FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            if path.stem not in _BASES:
                out[path.stem] = _compose(path)
    return out
