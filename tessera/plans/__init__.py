"""Named end-to-end jobs over a folder of Parquet tables.

Every job takes ``(spark, folder)``, reads the tables it needs from ``folder`` and returns
a DataFrame. Jobs that must leave files behind (tables, text results, model folders)
write them below the session's ``spark.checkpoint.dir``.

Some jobs have a reference SQL statement in a ``.sql`` file next to this module, written
for DuckDB over views named like the tables; ``reference_sql(name)`` returns its text.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
