"""The collector's log: CSV files of ship records, partitioned as `push=<start>/edition=<name>`.

Each `edition` is a version holding all records of its push. When later messages update a push, a
new version is written and the previous one from the same run is deleted. Versions from earlier runs
are never deleted here: readers use the latest by name, and a retention job may delete the rest.
"""

import time
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, to_timestamp_ntz, translate

from spanwatch.schemas import SHIP_RECORD, TEXT, build_schema
from spanwatch.session import get_shuffle_partitions, create_local_df
from spanwatch.storage.csv_log import CSV_OPTIONS
from spanwatch.storage.files import Folder

_NAME_FORMAT = "yyyyMMdd'T'HHmmss"
_SCHEMA = build_schema(**SHIP_RECORD, push=TEXT, edition=TEXT)
_RECORDS_PER_TASK = 2000


class PushLog:
    """Versioned CSV log of pushes. The directory does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._own_editions: dict[str, str] = {}

    def write(self, records: DataFrame, batch_id: int) -> None:
        """Write a new version of each push, given all its records with their `push_start`."""
        log_df = records.select(*SHIP_RECORD, _push_name().alias("push"))
        counts_by_push = dict(log_df.groupBy("push").count().collect())
        if not counts_by_push:
            return
        # The timestamp makes a replayed batch supersede any output of its first attempt.
        version = f"{batch_id:09d}-{time.time_ns()}"
        num_partitions = min(
            sum(counts_by_push.values()) // _RECORDS_PER_TASK + 1,
            get_shuffle_partitions(self._spark),
        )
        partitioned_df = log_df.repartitionByRange(num_partitions, "push", "ship_id")
        writer = partitioned_df.withColumn("edition", lit(version)).write.partitionBy(
            "push", "edition"
        )
        writer.mode("append").options(**CSV_OPTIONS).csv(self._folder.path)
        for push in counts_by_push:
            if push in self._own_editions:
                self._folder.discard(self._own_editions[push])
            self._own_editions[push] = f"push={push}/edition={version}"

    def read(self, pushes: DataFrame | None = None) -> DataFrame:
        """Read the latest version of all pushes, or of those in `pushes`, with `push_start`."""
        dir_names = self._folder.names()
        if pushes is not None:
            push_names = pushes.select(_push_name()).distinct().collect()
            requested_dirs = {f"push={name}" for (name,) in push_names}
            dir_names = requested_dirs.intersection(dir_names)
        df = self._all_editions(dir_names)
        if superseded := _find_superseded_versions(df):
            partition_path = format_string("push=%s/edition=%s", "push", "edition")
            df = df.filter(~partition_path.isin(superseded))
        push_start = to_timestamp_ntz("push", lit(_NAME_FORMAT))
        return df.select(push_start.alias("push_start"), *SHIP_RECORD)

    def unused_folders(self) -> list[str]:
        """Return the directories of superseded versions, for a retention job to delete."""
        superseded = _find_superseded_versions(self._all_editions(self._folder.names()))
        return [f"{self._folder.path}/{name}" for name in superseded]

    def _all_editions(self, dir_names: Collection[str]) -> DataFrame:
        if not dir_names:
            return create_local_df(self._spark, [], _SCHEMA)
        reader = self._spark.read.schema(_SCHEMA).options(
            basePath=self._folder.path, **CSV_OPTIONS
        )
        return reader.csv([f"{self._folder.path}/{name}" for name in dir_names])


def _push_name() -> Column:
    # Avoid `date_format`, which would convert the timestamp through the session time zone.
    return translate(col("push_start").cast("string"), " -:", "T")


def _find_superseded_versions(log_df: DataFrame) -> list[str]:
    partition_dirs = sorted(
        {tuple(file.split("/")[-3:-1]) for file in log_df.inputFiles()}
    )
    latest_by_push = dict(partition_dirs)
    return [
        f"{push}/{version}"
        for push, version in partition_dirs
        if version != latest_by_push[push]
    ]
