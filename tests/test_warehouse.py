import csv
import io

import pyarrow as pa
import pytest

from holdfast import Field, TableSpec
from holdfast.functions.numbers import finite_or_null
from holdfast.operators.loads import parse_lines
from holdfast.sources.tables import read_table
from holdfast.streaming.results_sql import STREAM_LOAD_CHECK

SMALL_SPEC = TableSpec(
    fields=(
        Field("customer_id"),
        Field("age", "int"),
        Field("charge", "double"),
        Field("customer_status"),
    ),
    numeric=("age", "charge"),
    categorical=(),
    banned=("customer_id",),
)

# Synthetic CSV lines, most intentionally malformed, mapped to their expected parsed values or error code.
CSV_PARSING_CASES = {
    "a,1,2.5,x": ("a", 1, 2.5, "x"),
    '"a,""b""","-7","0.10",None': ('a,"b"', -7, 0.1, "None"),
    ' a ,,"",b\\': (" a ", None, None, "b\\"),
    ',-2147483648,3,""""': (None, -2147483648, 3.0, '"'),
    'a,1,2,"' + 'x"",' * 50_000 + '"': ("a", 1, 2.0, 'x",' * 50_000),
    **dict.fromkeys(
        ["a,1,2", "a,1,2,x,", 'a,1,2,"x', 'a"b,1,2,x', '"a"b,1,2,x', ' "a",1,2,x', " "],
        "fields",
    ),
    **dict.fromkeys(["a,1.0,2,x", "a,2147483648,2,x", "a,+1,2,x"], "number"),
    **dict.fromkeys(["a,1,1e3,x", "a,1,.5,x", "a,1,NaN,x", "a, 1,2,x"], "number"),
    "customer_id,age,charge,customer_status": "number",
    "": "no_data",
}


def test_lines_are_parsed_strictly(spark):
    lines_df = spark.createDataFrame(
        [("f", 2, line) for line in CSV_PARSING_CASES],
        "file_name string, line_no long, raw_line string",
    )
    assert {
        row.raw_line: row.problem or row[4:]
        for row in parse_lines(lines_df, SMALL_SPEC).collect()
    } == CSV_PARSING_CASES
