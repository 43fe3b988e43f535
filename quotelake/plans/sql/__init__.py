"""DuckDB statements stating what some jobs return, over the landed tables
registered as views under their own names. Used as independent checks."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The text of ``{name}.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
