"""Helpers for naming temporary columns."""

from pyspark.sql import DataFrame


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a column name based on ``base_name`` that none of ``dfs`` uses, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name
