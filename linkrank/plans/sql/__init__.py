"""Reference SQL: what a query returns, stated in DuckDB SQL over the input tables.

Each `<query>.sql` file in this folder states the result of the query of the
same name. Tests run it with DuckDB over the same Parquet tables (registered
as views named after the tables) and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every .sql file in this folder and queries that return part of one."""
    sql = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
    return sql | {"rank_in_stages": f"SELECT run_id, title, rank FROM ({sql['ten_rank_updates']})"}
