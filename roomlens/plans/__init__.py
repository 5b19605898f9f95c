"""Ready-to-run jobs over a folder of rental tables.

Each job takes ``(spark, tables_dir)`` and returns its result DataFrame.
Jobs with a write step put their tables in a fresh run folder under the
session's shared checkpoint folder unless an ``out_dir`` is given, and
return the result read back from what they wrote, so the caller's action
does not recompute the job.

Several jobs have a reference query in DuckDB SQL beside them
(``<job>.sql``, over views named like the tables); ``reference_sql``
returns it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB SQL that states what job ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
