"""Readers for input tables, stored as `<name>.parquet` files or directories under one root."""

from pyspark.sql import DataFrame, SparkSession

from spanwatch.schemas import INPUT_SCHEMAS
from spanwatch.session import create_local_df
from spanwatch.storage.files import Folder

# Raw text compresses well and is expensive to parse, so even small files benefit from parallelism.
_RAW_TEXT_IDS = {"ais_messages": "message_id", "backfill_lines": "line_id"}
_MIN_RAW_BYTES_PER_TASK = 128 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024
_BATCH_BYTES_PER_CORE = 512 * 1024 * 1024


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the named input."""
    return f"{data_dir}/{name}.parquet"


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the named input exists."""
    return Folder(spark, input_path(data_dir, name)).exists()


def get_input_fingerprint(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Return an input's path, modification time, file count and size, for change detection."""
    path = input_path(data_dir, name)
    modified_at = Folder(spark, str(data_dir)).last_modified(path.rpartition("/")[2])
    return path, modified_at, *Folder(spark, path).file_count_and_size()


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))
    return _repartition_small_input(df, data_dir, name)


def read_input_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it doesn't exist yet."""
    if has_input(spark, data_dir, name):
        return read_input(spark, data_dir, name)
    return create_local_df(spark, [], INPUT_SCHEMAS[name])


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_input(spark, data_dir, name) for name in names]


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of existing and newly arriving files.

    By default, a backlog is processed in micro-batches sized to the cluster's parallelism.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file source treats a plain path as a directory; a glob can also match a single file.
    df = reader.parquet(input_path(data_dir, "{" + name + "}"))
    return _repartition_small_input(df, data_dir, name)


def _repartition_small_input(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition raw text with too few splits to use all cores. Large inputs are unchanged."""
    if name not in _RAW_TEXT_IDS:
        return df
    spark = df.sparkSession
    num_files, total_bytes = Folder(
        spark, input_path(data_dir, name)
    ).file_count_and_size()
    num_tasks = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_RAW_BYTES_PER_TASK
    )
    num_splits = max(num_files, total_bytes // _ROW_GROUP_BYTES)
    return (
        df.repartition(num_tasks, _RAW_TEXT_IDS[name])
        if num_tasks > 2 * num_splits
        else df
    )
