"""Readers for the corpus tables, stored as `<name>.parquet` files or folders in one directory."""

from pyspark.sql import DataFrame, SparkSession

from spanwatch.sources.inputs import input_path
from spanwatch.storage.files import Folder

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}
_BYTES_PER_TASK = 1024 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if too few input splits would leave cores idle."""
    docs = read_table(spark, data_dir, "documents")
    num_files, total_bytes = Folder(
        spark, input_path(data_dir, "documents")
    ).file_count_and_size()
    num_partitions = min(
        spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK
    )
    num_splits = max(num_files, total_bytes // _ROW_GROUP_BYTES)
    return (
        docs.repartition(num_partitions, "doc_id")
        if num_partitions > 2 * num_splits
        else docs
    )
