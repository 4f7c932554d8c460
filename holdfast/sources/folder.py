"""Read and write job results on any file system that Spark supports."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from holdfast.functions.numbers import format_plain_decimal
from holdfast.session import ensure_checkpoint_dir, run_concurrently

_log = logging.getLogger(__name__)

# RFC 4180 with no trimming or conversion: quotes are escaped by doubling and backslashes are literal.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer that marks completed writes with ``_SUCCESS``, even if disabled by default."""
    return df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )


@dataclass(frozen=True)
class ResultStore:
    """Named results stored under a base path.

    A write overwrites the result with the same name and leaves the rest of the directory unchanged.
    Each write returns a DataFrame backed by the written files, so downstream steps read from
    storage instead of recomputing it.
    """

    spark: SparkSession
    path: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, path: str | None, job_name: str
    ) -> ResultStore:
        """Return a store at ``path``, defaulting to a unique path under the shared checkpoint directory."""
        store = cls(
            spark,
            str(
                path
                or f"{ensure_checkpoint_dir(spark)}/holdfast/{job_name}-{uuid.uuid4().hex}"
            ),
        )
        _log.info("%s: writing to %s", job_name, store.path)
        return store

    def __truediv__(self, name: str) -> ResultStore:
        return ResultStore(self.spark, self.path_of(name))

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        _writer_with_success_marker(df).parquet(self.path_of(name))
        return self.spark.read.schema(df.schema).parquet(self.path_of(name))

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as CSV without scientific notation, which load validation would reject."""
        formatted_df = df.withColumns(
            {
                column: format_plain_decimal(column)
                for column, dtype in df.dtypes
                if dtype == "double"
            }
        )
        _writer_with_success_marker(formatted_df).csv(self.path_of(name), **CSV_DIALECT)
        return self.read_csv(name, df.schema)

    def write_json(self, name: str, df: DataFrame) -> DataFrame:
        _writer_with_success_marker(df).json(self.path_of(name), ignoreNullFields=False)
        return self.read_json(name, df.schema)

    def write_all(
        self,
        tables: Mapping[str, DataFrame] | None = None,
        csv: Mapping[str, DataFrame] | None = None,
        json: Mapping[str, DataFrame] | None = None,
    ) -> dict[str, DataFrame]:
        """Write independent results concurrently and return them keyed by name."""
        writes: dict[str, Callable[[], DataFrame]] = {}
        for write, results in (
            (self.write_table, tables),
            (self.write_csv, csv),
            (self.write_json, json),
        ):
            writes |= {
                name: partial(write, name, df) for name, df in (results or {}).items()
            }
        return dict(
            zip(writes, run_concurrently(self.spark, *writes.values()), strict=True)
        )

    def read(self, name: str) -> DataFrame:
        """Read result ``name``, detecting its format from the file extensions."""
        formats = {entry.rpartition(".")[2] for entry in (self / name).names()}
        return (
            self.read_csv
            if "csv" in formats
            else self.read_json if "json" in formats else self.read_table
        )(name)

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path_of(name))

    def read_csv(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a CSV result that may contain multiline values. The schema is inferred if omitted."""
        return self.spark.read.csv(
            self.path_of(name),
            schema,
            inferSchema=schema is None,
            enforceSchema=False,
            multiLine=True,
            # Preserve quoted empty strings, which are read as null by default. Unquoted empty fields stay null.
            nullValue=uuid.uuid4().hex,
            mode="FAILFAST",
            **CSV_DIALECT,
        )

    def read_json(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        return self.spark.read.json(self.path_of(name), schema, mode="FAILFAST")

    def has(self, name: str) -> bool:
        """Return whether result ``name`` was fully written, based on its ``_SUCCESS`` marker."""
        fs, path = self._locate(f"{name}/_SUCCESS")
        return fs.exists(path)

    def has_folder(self, name: str) -> bool:
        fs, path = self._locate(name)
        return fs.isDirectory(path)

    def next_version(self) -> ResultStore:
        """Return a store for the next version, numbered above all existing ones, including incomplete ones."""
        return self / f"{max(map(int, self._versions()), default=0) + 1:06d}"

    def newest_version(self, last_result: str) -> ResultStore | None:
        """Return the latest complete version, or None. A version is complete once ``last_result`` is written."""
        return next(
            (
                self / name
                for name in reversed(self._versions())
                if self.has(f"{name}/{last_result}")
            ),
            None,
        )

    def _versions(self) -> list[str]:
        return [name for name in self.names() if name.isdigit()]

    def names(self) -> list[str]:
        """List the directory's entries in sorted order, including incomplete results."""
        fs, path = self._locate("")
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by the current run."""
        fs, path = self._locate("")
        fs.delete(path, True)

    def _locate(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path_of(name))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
