"""Query plans over the extract tables: staging, products, reports and checks."""

from __future__ import annotations

import re
from importlib import resources

_INCLUDED = re.compile(r"\{\{(\w+)\}\}")
_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def reference_sql(name: str) -> str:
    """Reference SQL (DuckDB dialect) that states what query ``name`` returns over the raw
    extract tables registered as views under their names; used to test the Spark plans.

    A file may start from other queries' results: a line ``-- uses: a, b`` makes ``a`` and
    ``b`` available as common table expressions. ``{{a}}`` stands for the query itself, which then
    reads whatever the text around it defines under the tables' names.
    """
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    text = _INCLUDED.sub(lambda m: f"(\n{reference_sql(m[1])}\n)", text)
    m = _USES.search(text)
    if not m:
        return text
    ctes = ",\n".join(f"{u} AS (\n{reference_sql(u)}\n)" for u in (x.strip() for x in m.group(1).split(",")))
    body = text[m.end():].lstrip()
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
