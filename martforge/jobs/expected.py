"""Expected-result SQL (DuckDB dialect) stating what some jobs return, over the source tables as views.

Each statement lives in ``<job name>.sql`` beside the job modules; tests run
it in DuckDB over the same Parquet tables and compare it with the job. A
statement may start with ``-- with: a, b``: the statements named there are
then available to it as common table expressions of those names.
"""

from __future__ import annotations

from importlib import resources

_WITH = "-- with:"


def _raw() -> dict[str, str]:
    folder = resources.files("martforge.jobs")
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in folder.iterdir() if entry.name.endswith(".sql")}


def _expand(name: str, raw: dict[str, str], seen: tuple = ()) -> str:
    if name in seen:
        raise ValueError(f"expected-result SQL {name} includes itself")
    text = raw[name].strip()
    lines = text.splitlines()
    if not lines or not lines[0].startswith(_WITH):
        return text
    names = [n.strip() for n in lines[0][len(_WITH):].split(",") if n.strip()]
    body = "\n".join(lines[1:]).strip()
    ctes = ",\n".join(f"{n} AS (\n{_expand(n, raw, seen + (name,))}\n)" for n in names)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def expected_sql() -> dict[str, str]:
    """Job name → DuckDB SQL, for every job that has an expected-result statement."""
    raw = _raw()
    return {name: _expand(name, raw) for name in sorted(raw)}
