"""DuckDB SQL stating what each job returns, one ``<job>.sql`` file per job.

The SQL reads the same Parquet tables registered as views under their names
(``readings``, ``sensors``, ...).  Tests run it next to the Spark job and
compare the rows.
"""

from __future__ import annotations

from importlib import resources


def job_sql() -> dict[str, str]:
    """Every job's SQL, keyed by job name."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
