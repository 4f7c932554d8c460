"""Input table readers. Each table is a Parquet file or directory named ``<name>.parquet`` in a data directory."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.schemas import require_columns, schema_ddl
from holdfast.sources.folder import ResultStore
from holdfast.spec import SUBSCRIBERS, TableSpec

# Caps the input size of each micro-batch so that a backlog is processed in resumable steps.
BYTES_PER_TRIGGER = 64 << 30


def get_column_types(name: str, spec: TableSpec = SUBSCRIBERS) -> dict[str, str]:
    """Return the required columns of table ``name`` and their types. Timestamps are timezone-naive UTC."""
    model_key_types = {"bundle_id": "bigint", "fold": "int"}
    return {
        "subscribers": spec.types,
        "subscriber_dump": {
            column: spec.types[column] for column in (spec.key, *spec.features)
        },
        "subscriber_updates": {
            "update_id": "bigint",
            "changed_at": "timestamp_ntz",
            **spec.types,
        },
        "extract_lines": {
            "file_name": "string",
            "line_no": "bigint",
            "raw_line": "string",
        },
        "scoring_requests": {
            "request_id": "bigint",
            "batch_id": "bigint",
            "caller": "string",
            "sent_at": "timestamp_ntz",
            "body": "string",
        },
        "holdout_scores": {
            spec.key: spec.types[spec.key],
            "model_name": "string",
            "scored_at": "timestamp_ntz",
            "state": "string",
            "contract": "string",
            "tenure_in_months": "int",
            spec.status: "string",
            "score": "double",
        },
        "what_if_scenarios": {"scenario_id": "bigint"},
        "model_bundles": {
            "bundle_id": "bigint",
            "model_name": "string",
            "threshold": "double",
        },
        "model_terms": {
            **model_key_types,
            "feature": "string",
            "category": "string",
            "center": "double",
            "spread": "double",
            "weight": "double",
        },
        "model_knots": {**model_key_types, "margin": "double", "probability": "double"},
    }[name]


def read_table(
    spark: SparkSession, data_dir: str, name: str, spec: TableSpec = SUBSCRIBERS
) -> DataFrame:
    """Read table ``name`` as stored. A missing required column raises an error instead of being read as nulls."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    require_columns(df, get_column_types(name, spec), name)
    types = dict(df.dtypes)
    ntz_overrides = {
        column: "timestamp_ntz"
        for column, dtype in types.items()
        if dtype == "timestamp"
    }
    return (
        spark.read.schema(schema_ddl(types | ntz_overrides)).parquet(path)
        if ntz_overrides
        else df
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    spec: TableSpec = SUBSCRIBERS,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Read table ``name`` as a stream with its declared schema, picking up new files in its directory."""
    path = re.sub(r"([*?\[\]{}\\])", r"\\\1", f"{data_dir}/{name}.parquet")
    if not ResultStore(spark, str(data_dir)).has_folder(f"{name}.parquet"):
        # The file source only accepts directories and glob patterns, so match a single file with a glob.
        path = path.removesuffix("parquet") + "{parquet}"
    return (
        spark.readStream.schema(schema_ddl(get_column_types(name, spec)))
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(path)
    )
