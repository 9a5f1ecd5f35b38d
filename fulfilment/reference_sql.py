"""Reference SQL for the queries, kept beside each query's code.

Every query with a plain-SQL statement of its result has a ``<name>.sql``
file next to the module that builds it.  The statements are written for
DuckDB over views named like the source tables (``vbak``, ``lips``, ...),
and serve as an independent check of the Spark plans: the test suite runs
both and compares.

A file may start with a line ``-- uses: a, b`` naming other statements it
reads as relations (``fact_delivery_item``, ``dedup_delivery_items``, ...).
:func:`reference_sql` resolves those recursively and returns one
self-contained statement with the dependencies as common table expressions.
"""

from __future__ import annotations

import functools
import re
from importlib import resources

PACKAGES = (
    "fulfilment.functions",
    "fulfilment.operators",
    "fulfilment.plans",
    "fulfilment.sources",
    "fulfilment.streaming",
)

_USES = re.compile(r"^--\s*uses:\s*(.*)$", re.MULTILINE)


@functools.cache
def _index() -> dict[str, str]:
    found: dict[str, str] = {}
    for pkg in PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return found


def names() -> list[str]:
    """Names of all statements, sorted."""
    return sorted(_index())


def _body(name: str) -> tuple[list[str], str]:
    text = _index()[name]
    uses: list[str] = []
    for m in _USES.finditer(text):
        uses += [u.strip() for u in m.group(1).split(",") if u.strip()]
    body = "\n".join(line for line in text.splitlines() if not line.strip().startswith("--")).strip()
    return uses, body.rstrip(";").strip()


def _order(name: str, seen: list[str]) -> None:
    uses, _ = _body(name)
    for u in uses:
        if u not in seen:
            _order(u, seen)
    if name not in seen:
        seen.append(name)


def reference_sql(name: str) -> str:
    """One self-contained statement for ``name`` with its dependencies inlined."""
    order: list[str] = []
    _order(name, order)
    deps = [f"{d} AS (\n{_body(d)[1]}\n)" for d in order[:-1]]
    main = _body(name)[1]
    if not deps:
        return main
    if re.match(r"(?is)^with\s", main):
        return "WITH " + ",\n".join(deps) + ",\n" + re.sub(r"(?is)^with\s+", "", main, count=1)
    return "WITH " + ",\n".join(deps) + "\n" + main
