"""Helpers for building schema DDL and validating required columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from holdfast.errors import SchemaError
from holdfast.functions.expressions import quoted


def schema_ddl(column_types: Mapping[str, str]) -> str:
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in column_types.items())


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "the table"
) -> None:
    actual_columns = set(df.columns)
    if missing := [name for name in columns if name not in actual_columns]:
        raise SchemaError(f"{table_name} lacks the declared columns {missing}")
