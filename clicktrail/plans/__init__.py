"""Models and reports built from the raw tables.

Each query that can be stated in SQL also ships a reference SQL file beside
its code (``<query>.sql``, DuckDB dialect, reading the raw tables as views of
the same names). The tests compare the Spark plans with it. A file whose
first line is ``-- uses: a, b`` reads the results of other reference queries
by those names; reference_sql() puts them in front as common table
expressions.
"""

from __future__ import annotations

from importlib import resources

_USES = "-- uses:"


def _raw(name: str) -> str | None:
    path = resources.files(__package__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if not first.startswith(_USES):
        return []
    return [n.strip() for n in first[len(_USES):].split(",") if n.strip()]


def _body_after_with(text: str) -> tuple[bool, str]:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).strip()
    if body[:14].upper() == "WITH RECURSIVE":
        body = f"WITH{body[14:]}"
    if body[:4].upper() == "WITH" and body[4:5].isspace():
        return True, body[4:].strip()
    return False, body


def reference_sql(name: str) -> str | None:
    """Full text of the reference SQL of a query, or None when it has none."""
    text = _raw(name)
    if text is None:
        return None
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_raw(n) or ""):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    if not order:
        return text
    ctes = []
    for dep in order:
        has_with, body = _body_after_with(_raw(dep))
        ctes.append(f"{dep} AS (\n{'WITH RECURSIVE ' + body if has_with else body}\n)")
    has_with, body = _body_after_with(text)
    glue = ",\n" if has_with else "\n"
    # Any table expression may be recursive after this word, none has to be.
    return "WITH RECURSIVE " + ",\n".join(ctes) + glue + body


def reference_sql_names() -> list[str]:
    """Names of all queries that have a reference SQL file."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
