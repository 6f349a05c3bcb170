"""Reference SQL (DuckDB dialect) that states exactly what some jobs return.

Each ``sql/<job>.sql`` file reads the source tables as views named after
them (``reviews``, ``prediction_log``, ...).  Tests run the SQL with DuckDB
and compare its rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text of ``sql/<name>.sql``."""
    return resources.files("revlens.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")


def available() -> list[str]:
    """Names of all reference SQL files."""
    folder = resources.files("revlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
