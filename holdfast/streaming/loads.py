"""Streaming load validation over ``extract_lines``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.loads import (
    NO_DATA,
    validate_loads,
    parse_lines,
    split_malformed_lines,
)
from holdfast.operators.reshape import union_by_name
from holdfast.session import broadcast_if_small, cached, spread
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources.deliveries import PART_FILE_MIN_ROWS
from holdfast.sources.folder import ResultStore
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.tables import stream_table
from holdfast.spec import TableSpec
from holdfast.streaming import sinks


@dataclass(frozen=True)
class StreamingLoadValidator:
    """Validate files incrementally as their lines arrive. The stored lines are the only state.

    Each micro-batch is parsed once and appended. The affected files are then revalidated using their stored
    keys, reading from the earliest micro-batch that contains any of those files. Replays are idempotent.
    """

    folder: ResultStore
    min_rows: int
    spec: TableSpec

    @property
    def verdicts(self) -> KeyedTable:
        return sinks.aggregate_table(self.folder / "verdicts", ["file_name"])

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        with cached(
            parse_lines(
                spread(lines, "file_name", "line_no"), self.spec, keep_sound_text=False
            )
        ) as parsed_df:
            files = self._with_first_batch(
                broadcast_if_small(parsed_df.select("file_name").distinct()), batch_id
            )
            tables = dict(
                zip(
                    ("staging", "quarantine"),
                    split_malformed_lines(parsed_df, self.spec),
                    strict=True,
                )
            )
            sinks.append_batch(self.folder, batch_id, tables)
        min_batch_id = files.agg(
            F.coalesce(F.min("first_batch"), F.lit(batch_id))
        ).first()[0]
        stored_df = union_by_name(
            sinks.read_batches(self.folder, name, df, min_batch_id)
            for name, df in tables.items()
        )
        cumulative_df = union_by_name(
            [
                stored_df.join(files, "file_name"),
                files.withColumn("problem", F.lit(NO_DATA)),
            ]
        )
        checks = validate_loads(
            cumulative_df, ["file_name", "first_batch"], self.min_rows, self.spec
        )
        self.verdicts.upsert(sinks.with_batch_id(checks, batch_id))

    def _with_first_batch(self, files: DataFrame, batch_id: int) -> DataFrame:
        current_df = files.withColumn("first_batch", F.lit(batch_id).cast("long"))
        if not self.verdicts.exists():
            return current_df
        combined_df = union_by_name([current_df, self.verdicts.lookup(files)])
        return broadcast_if_small(
            combined_df.groupBy("file_name").agg(
                F.min("first_batch").alias("first_batch")
            )
        )


def stream_load_check(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    min_rows: int = PART_FILE_MIN_ROWS,
    every: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate delivered files as their lines arrive, to detect bad loads before they are published.

    Appends valid rows to ``staging`` and malformed lines to ``quarantine``, and upserts results into ``verdicts``.
    """
    spec = settings.spec
    folder = ResultStore.for_job(spark, out_dir, "stream_load_check")
    validator = StreamingLoadValidator(folder, min_rows, spec)
    lines = stream_table(spark, data_dir, "extract_lines")
    sinks.await_queries(
        sinks.start(lines, validator.apply, folder / "checkpoint", every)
    )
    return sinks.read_table_or_empty(
        validator.verdicts,
        like=validate_loads(parse_lines(lines, spec), ["file_name"], min_rows, spec),
    )
