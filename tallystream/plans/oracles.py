"""Cross-check SQL for the jobs, written for DuckDB over the tables registered as
views under their own names. Each statement restates what its job returns in
plain SQL (range joins, whole-group windows), independent of the Spark plan; the
tests compare the two."""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def _fragment(name: str) -> str:
    lines = (_DIR / f"_{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.startswith("--"))


def check_sql(name: str) -> str:
    """The statement `name` (a file in the `sql` folder) with its shared
    fragments filled in."""
    text = (_DIR / f"{name}.sql").read_text()
    for frag in ("legs", "plays"):
        marker = "{" + frag + "}"
        if marker in text:
            text = text.replace(marker, _fragment(frag))
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))
