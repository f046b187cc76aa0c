"""Independent DuckDB SQL reference implementations used to test the corpus queries."""

from importlib.resources import files


def statement(name: str) -> str:
    return (
        (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8").strip()
    )
