"""Access to the DuckDB-dialect SQL files that state, independently of Spark, what several
queries return. They are used to test the Spark plans against a second engine.

A file may start with a ``-- uses: a, b`` line naming other SQL files it reads as tables;
:func:`statement` resolves those recursively and puts them in front as common table
expressions, so each file stays a short statement over named inputs. Stored input tables
(``loan_tape``, ``scenarios``, ...) are read by their own names.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGE = "creditlens.operators"


def _raw(name: str, package: str = SQL_PACKAGE) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def uses(name: str, package: str = SQL_PACKAGE) -> list[str]:
    """Names listed on the file's ``-- uses:`` line."""
    for line in _raw(name, package).splitlines():
        s = line.strip()
        if s.startswith("-- uses:"):
            return [x.strip() for x in s[len("-- uses:"):].split(",") if x.strip()]
    return []


def read_sql(name: str, package: str = SQL_PACKAGE) -> str:
    """Text of ``<name>.sql`` without comment lines or a trailing semicolon."""
    lines = [ln for ln in _raw(name, package).splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def with_ctes(body: str, ctes: dict[str, str]) -> str:
    """Prefix ``body`` with named common table expressions, merging with its own WITH."""
    if not ctes:
        return body
    prefix = ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    stripped = body.lstrip()
    if stripped[:4].upper() == "WITH" and stripped[4:5].isspace():
        return f"WITH {prefix},{stripped[4:]}"
    return f"WITH {prefix}\n{stripped}"


def statement(name: str, package: str = SQL_PACKAGE) -> str:
    """A self-contained statement for ``name`` with every file it uses inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in uses(n, package):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    return with_ctes(read_sql(name, package), {dep: read_sql(dep, package) for dep in order})


def statement_over(name: str, table: str, replacement: str, package: str = SQL_PACKAGE) -> str:
    """``statement(name)`` with every read of stored ``table`` redirected to ``replacement``,
    a named common table expression the caller supplies (e.g. the latest state per loan)."""
    text = statement(name, package)
    return text.replace(f"FROM {table}\n", f"FROM {replacement}\n").replace(f"FROM {table} ", f"FROM {replacement} ")
