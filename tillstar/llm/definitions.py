"""DuckDB reference SQL for the corpus queries that can be expressed in SQL."""

from importlib.resources import files

from tillstar.definitions import Query


def read_reference_sql(query: Query) -> str:
    return (files(__package__) / "sql" / f"{query.__name__}.sql").read_text(
        encoding="utf-8"
    )
