"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``sql/<name>.sql`` file is a self-contained statement over the input
tables registered as views under their own names (``bronze_vacancies``,
``skill_terms``, ...).  A first line ``-- include: silver, tags`` prefixes the
shared definitions of silver (``_silver.sql``) and of the skill tags
(``_tags.sql``) as common table expressions.  The statements are written
independently of the Spark code and serve as its cross-check in the tests.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

_INCLUDE = "-- include:"


def _read(name: str) -> str:
    return resources.files("talentlake.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def _body(name: str) -> tuple[list[str], str]:
    text = _read(name)
    first, _, rest = text.partition("\n")
    if first.startswith(_INCLUDE):
        parts = [p.strip() for p in first[len(_INCLUDE):].split(",") if p.strip()]
        return parts, rest
    return [], text


@cache
def reference_sql(name: str) -> str:
    """The complete reference statement for query ``name``."""
    parts, body = _body(name)
    if not parts:
        return body.strip()
    ctes = ",\n".join(_read(f"_{p}").split("\n", 1)[1].strip() for p in parts)
    body = body.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of the queries that have a reference statement."""
    folder = resources.files("talentlake.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))
