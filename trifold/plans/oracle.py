"""Reference SQL for the jobs whose result can be stated as one query.

Each ``sql/<job>.sql`` file is written in DuckDB's dialect against views
named after the tables (``photos``, ``places``, ...). They are independent,
brute-force statements of what each job returns, used to check the Spark
plans on real tables.
"""

from __future__ import annotations

from importlib import resources


def sql_names() -> list[str]:
    folder = resources.files("trifold.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def sql_for(name: str) -> str:
    return resources.files("trifold.plans").joinpath("sql", f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {name: sql_for(name) for name in sql_names()}
