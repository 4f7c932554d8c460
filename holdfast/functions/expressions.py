"""Expression helpers: quoting, literals, optimizer barriers and binary search."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str | float) -> str:
    """Format a string or double as a SQL literal. Strings are hex-encoded, so they need no escaping."""
    if isinstance(value, str):
        return f"string(X'{value.encode().hex()}')"
    return f"double('{float(value)!r}')"


def typed_literal(
    value: Sequence[Any] | Mapping[str, Any], dtype: DataType | str
) -> Column:
    """Convert a list or dict to a single literal of type ``dtype``; ``lit`` would send it element by element.

    A value that cannot be parsed, such as a dict with a very long key, fails the job instead of becoming null.
    """
    return F.from_json(F.lit(json.dumps(value)), dtype, {"mode": "FAILFAST"})


def array_literal_sql(values: Iterable[Any], element_type: str) -> str:
    """Return the SQL equivalent of ``typed_literal`` for an array."""
    return f"from_json({sql_literal(json.dumps(list(values)))}, 'array<{element_type}>', map('mode', 'FAILFAST'))"


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], **column_types: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Keyword arguments give the column names and types."""
    fields = ", ".join(
        f"{quoted(name)}: {dtype}" for name, dtype in column_types.items()
    )
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.range(0, 1, 1, 1).select(
        F.inline(typed_literal(records, f"array<struct<{fields}>>"))
    )


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator to block predicate pushdown.

    A pushed-down filter inlines the full expression for each column it references, so a parsed line
    would be parsed many times. A generator's output is always evaluated only once.
    """
    return F.explode(F.array(value))


def codegen_barrier_sql(expression: str) -> str:
    """Wrap a SQL ``expression`` to exclude its projection from whole-stage code generation.

    Whole-stage codegen fuses dozens of wide expressions into one Java method that is too large to JIT-compile
    and runs several times slower. A projection containing a lambda is split into small methods instead.
    """
    return f"CASE WHEN forall(array(), nothing -> true) THEN {expression} END"


def bisect_right_column(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements <= ``value`` in an ascending array of length ``size``, using binary search."""
    strides = [1 << power for power in reversed(range(size.bit_length()))]

    def advance(position: Column, stride: Column) -> Column:
        candidate = position + stride
        return F.when(
            F.try_element_at(sorted_array, candidate) <= value, candidate
        ).otherwise(position)

    return F.aggregate(typed_literal(strides, "array<int>"), F.lit(0), advance)
