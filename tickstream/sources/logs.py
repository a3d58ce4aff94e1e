"""Keyed logs: read a log dump with its declared schema, as a batch or a stream."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from tickstream import schemas


class SchemaMismatch(ValueError):
    """A table's stored columns do not fit the declared schema."""


def _check_fits(found: T.StructType, declared: T.StructType, path: str) -> None:
    stored = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{path}: missing column {field.name!r}")
        have = stored[field.name]
        if have != field.dataType and not (
            isinstance(field.dataType, T.TimestampType) and isinstance(have, T.TimestampNTZType)
        ):
            raise SchemaMismatch(
                f"{path}: column {field.name!r} is {have.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a declared schema.

    The files' own schema (footer metadata only) is checked first, so a table
    whose columns do not fit fails here instead of yielding nulls.
    """
    _check_fits(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_log(spark: SparkSession, path: str, binary_key: bool = False) -> DataFrame:
    """A keyed log dump: ``partition, offset, key, value, log_time``, one row per
    stored row (copies included; see :func:`one_per_record`)."""
    schema = schemas.BINARY_KEY_LOG_SCHEMA if binary_key else schemas.LOG_SCHEMA
    return read_table(spark, path, schema)


def read_log_stream(
    spark: SparkSession, path: str, binary_key: bool = False, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The same log as an unbounded stream of files landing in ``path``."""
    schema = schemas.BINARY_KEY_LOG_SCHEMA if binary_key else schemas.LOG_SCHEMA
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)


@dataclass(frozen=True)
class LogPort:
    """Where a keyed log is kept: any connector of Spark, with its options.

    Connectors with a ``path`` keep the log in files with the columns of a log dump.  Each batch
    has a folder there, so writing a batch again replaces it.  Stages joined by files take turns:
    a batch should be complete before it is read.  Other connectors, such as ``kafka``, number and time the records themselves;
    ``read_options`` and ``write_options`` hold what only one side takes, such as the topic.
    """

    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)
    binary_key: bool = False

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        schema = schemas.BINARY_KEY_LOG_SCHEMA if self.binary_key else schemas.LOG_SCHEMA
        reader = reader.format(self.format).options(**self.options, **self.read_options)
        rows = (reader.schema(schema) if "path" in self.options else reader).load()
        if "log_time" not in rows.columns:
            rows = rows.withColumnRenamed("timestamp", "log_time")
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.readStream)

    def append(self, records: DataFrame, batch_id: int) -> None:
        """Write the ``records`` (``partition, offset, key, value``) of one batch."""
        rows = records.select("partition", "offset", "key", "value", F.current_timestamp().alias("log_time"))
        options = {**self.options, **self.write_options}
        if "path" in options:
            folder = f"{options.pop('path')}/batch_id={batch_id}"
            rows.write.format(self.format).options(**options).mode("overwrite").save(folder)
        else:
            rows.write.format(self.format).options(**options).mode("append").save()
