"""Strict parsing and load validation for incoming CSV files.

Spark's CSV reader tolerates stray quotes and accepts '1e3' or 'NaN' as numbers, so it cannot reliably detect
malformed lines. This module validates lines against RFC 4180 instead, using built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.expressions import (
    pushdown_barrier,
    quoted,
    sql_literal,
    codegen_barrier_sql,
)
from holdfast.functions.numbers import PLAIN_INTEGER, PLAIN_NUMBER
from holdfast.operators.cleaning import ValidationResult
from holdfast.operators.quality import load_status
from holdfast.spec import SUBSCRIBERS, Field, TableSpec

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

# Multiline records: a line that ends inside a quoted field, and one that starts inside it and completes the record.
OPENS_FIELD = rf'\A(?:{_FIELD},)*+"[^"]*+(?:""[^"]*+)*+\z'
CLOSES_FIELD = rf'\A[^"]*+(?:""[^"]*+)*+"(?:,{_FIELD})*+\r?\z'

NO_DATA, BAD_HEADER = "no_data", "bad_header"


def is_data_line() -> Column:
    """Return a predicate that excludes file headers and empty lines."""
    return F.expr("line_no != 1 AND raw_line != ''")


def is_malformed() -> Column:
    return F.col("problem") != NO_DATA


def _split_record(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if it is not a single valid record."""

    def unquote(field: Column) -> Column:
        inner = F.substr(field, F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    is_plain = ~(line.contains('"') | line.contains("\r") | line.contains("\n"))
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1)
    return F.when(is_plain, F.split(line, ",")).when(
        line.rlike(_RECORD), F.transform(fields, unquote)
    )


def _is_plain_number(value_sql: str, field: Field) -> str:
    if field.dtype == "int":
        return f"{value_sql} RLIKE {sql_literal(PLAIN_INTEGER)} AND try_cast({value_sql} AS int) IS NOT NULL"
    return f"{value_sql} RLIKE {sql_literal(PLAIN_NUMBER)}"


def may_be_header(line: Column, spec: TableSpec = SUBSCRIBERS) -> Column:
    """Check that a line contains every column name: a cheap ``header_positions`` prefilter with no false negatives."""
    return reduce(
        and_,
        (
            F.lower(line).contains(name.lower().replace('"', '""'))
            for name in spec.columns
        ),
    )


def header_positions(header: Column, spec: TableSpec = SUBSCRIBERS) -> Column:
    """Return each schema column's zero-based index; null unless the header has exactly those names, ignoring case."""
    names = _split_record(F.lower(header))
    expected_names = F.lit([name.lower() for name in spec.columns])
    positions = F.transform(
        expected_names, lambda name: F.array_position(names, name) - 1
    )
    return F.when(
        (F.size(names) == len(spec.columns)) & (F.array_min(positions) >= 0),
        positions.cast("array<int>"),
    )


def _with_fields(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, Column]:
    """Return the lines with ``_fields`` in schema order, and a chainable ``when`` expression for structural errors."""
    error = F.when(~is_data_line(), NO_DATA)
    split_df = df.withColumn("_fields", _split_record(F.col("raw_line")))
    size_ok = F.size("_fields").eqNullSafe(len(spec.fields))
    if "positions" in df.columns:
        error = F.when(F.isnull("positions"), BAD_HEADER).when(~is_data_line(), NO_DATA)
        split_df = split_df.withColumn(
            "_fields",
            F.when(size_ok, F.transform("positions", lambda i: F.get("_fields", i))),
        )
    return split_df, error.when(~size_ok, "fields")


def split_lines(lines_df: DataFrame, spec: TableSpec = SUBSCRIBERS) -> DataFrame:
    """Like ``parse_lines``, but for auditing: keep all fields as strings and skip numeric validation."""
    split_df, error = _with_fields(lines_df, spec)
    field_exprs = (
        f"if(problem IS NULL, nullif(_fields[{index}], ''), NULL) AS {quoted(name)}"
        for index, name in enumerate(spec.columns)
    )
    flagged_df = split_df.withColumn("problem", pushdown_barrier(error))
    return flagged_df.selectExpr("*", *field_exprs).drop(
        "_fields", "positions", "raw_line"
    )


def parse_lines(
    lines_df: DataFrame, spec: TableSpec = SUBSCRIBERS, keep_sound_text: bool = True
) -> DataFrame:
    """Parse rows of ``file_name, line_no, raw_line``, adding ``problem`` and the schema's typed columns.

    Fields are mapped by position, or by the header-derived ``positions`` column if present. ``problem`` is
    'bad_header' for all lines under an invalid header, 'no_data' for headers and empty lines, 'fields' if the line
    is not a single record with the expected field count, 'number' if a numeric field is not a plain number, and
    null for valid lines. Only valid lines get values; empty fields become null, and nothing is trimmed.
    If ``keep_sound_text`` is False, ``raw_line`` is null for valid lines, which halves the storage needed.
    """
    numbers_ok = " AND ".join(
        f"(_fields[{index}] = '' OR {_is_plain_number(f'_fields[{index}]', field)})"
        for index, field in enumerate(spec.fields)
        if field.is_number
    )
    split_df, error = _with_fields(lines_df, spec)
    field_exprs = (
        codegen_barrier_sql(
            f"CASE WHEN problem IS NULL AND _fields[{index}] != '' THEN {field.dtype}(_fields[{index}]) END"
        )
        + f" AS {quoted(field.name)}"
        for index, field in enumerate(spec.fields)
    )
    flagged_df = split_df.withColumn(
        "problem", pushdown_barrier(error.when(~F.expr(numbers_ok or "true"), "number"))
    )
    parsed_df = flagged_df.selectExpr("*", *field_exprs).drop("_fields", "positions")
    return (
        parsed_df
        if keep_sound_text
        else parsed_df.withColumn("raw_line", F.when(is_malformed(), F.col("raw_line")))
    )


def split_malformed_lines(
    parsed_df: DataFrame, spec: TableSpec = SUBSCRIBERS
) -> ValidationResult:
    """Split parsed lines into valid typed rows and malformed lines with their source location and raw text."""
    metadata_columns = [
        name
        for name in parsed_df.columns
        if name not in ("raw_line", "problem", *spec.columns)
    ]
    return ValidationResult(
        parsed_df.filter("problem IS NULL").select(*metadata_columns, *spec.columns),
        parsed_df.filter(is_malformed()).select(
            *metadata_columns, "problem", "raw_line"
        ),
    )


def validate_loads(
    parsed_df: DataFrame,
    by: Sequence[str],
    min_rows: int,
    spec: TableSpec = SUBSCRIBERS,
) -> DataFrame:
    """Return ``n_rows, n_malformed, n_customers, verdict`` per load, keyed on ``by``, including header-only loads."""
    counts_df = parsed_df.groupBy(*by).agg(
        F.count_if(F.isnull("problem")).alias("n_rows"),
        F.count_if(is_malformed()).alias("n_malformed"),
        F.count_distinct(spec.key).alias("n_customers"),
        F.when(F.bool_or(F.col("problem") == BAD_HEADER), BAD_HEADER).alias("verdict"),
    )
    return counts_df.withColumn("verdict", F.coalesce("verdict", load_status(min_rows)))
