"""Named jobs: each takes a Spark session and a folder of Parquet tables and returns a DataFrame.

Reference SQL for DuckDB sits beside the jobs as ``<name>.sql`` files; ``reference_sql``
loads one by name. They state the same results over views named after the tables. ``{violation_id}``
in a statement stands for the id of the violation in ``type, cs, ce, ts_s, ts_e, speed, car_plate``, and the
name of another statement in braces for its rows.
"""

from __future__ import annotations

import re
from importlib import resources


VIOLATION_ID = """left(sha256(concat_ws('|', type,
  coalesce(CAST(cs AS VARCHAR), '~'), coalesce(CAST(ce AS VARCHAR), '~'),
  coalesce(CAST(epoch_us(ts_s) AS VARCHAR), '~'), coalesce(CAST(epoch_us(ts_e) AS VARCHAR), '~'),
  coalesce(concat_ws('+', CAST(CAST(round(speed * 1000000.0) AS BIGINT) AS VARCHAR),
    CAST(nullif(CAST(round((speed - round(speed * 1000000.0) / 1000000.0) * 1e18) AS BIGINT), 0) AS VARCHAR)), '~'),
  car_plate)), 32)"""


def reference_sql(name: str) -> str:
    """The DuckDB statement stating what job ``name`` returns."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    named = lambda m: VIOLATION_ID if m[1] == "violation_id" else f"({reference_sql(m[1])})"
    return re.sub(r"\{([a-z_]+)\}", named, text)


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
