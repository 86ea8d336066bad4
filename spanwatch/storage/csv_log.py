"""Read and write ship records as CSV, preserving values on a round trip."""

from pyspark.sql import DataFrame, SparkSession

from spanwatch.schemas import SHIP_RECORD, build_schema

# RFC 4180 quoting, no trimming, and line breaks allowed in values. Empty strings are read as null.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def append_to_log(records: DataFrame, log_dir: str) -> None:
    """Append ship records to a log directory as new files, each with a header row."""
    records.select(*SHIP_RECORD).write.mode("append").options(**CSV_OPTIONS).csv(
        log_dir
    )


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read all ship records from a log directory."""
    return (
        spark.read.schema(build_schema(**SHIP_RECORD))
        .options(**CSV_OPTIONS)
        .csv(log_dir)
    )
