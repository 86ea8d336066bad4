"""Keyed, versioned tables backed by plain files.

Each write creates a new directory with one subdirectory, a *segment*, per partition. It commits
when a journal entry lists the segments that now make up the table. An interrupted write therefore
leaves the previous snapshot readable, and one of two concurrent writers fails safely. Upserts are
copy-on-write: they scan only the affected partitions and rewrite only files with matching keys.
"""

import time
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, expr, lit, pmod
from pyspark.sql.types import StructType

from spanwatch.operators.rows import with_upsert_action
from spanwatch.schemas import TEXT, TIME
from spanwatch.session import cached, materialize, create_local_df
from spanwatch.storage.files import Folder, Journal

ORPHAN_RETENTION = timedelta(hours=12)
MAX_SEGMENTS = 4
_SPLITS_PER_PARTITION = 8
# A row's source file, as `<segment>/<name>`. Spark pushes filters on it down to file listing.
_RELATIVE_PATH_EXPR = "substring_index(_metadata.file_path, '/', -3)"


@dataclass(frozen=True)
class TableSpec:
    """Table definition. `partition` derives a short string, such as a date, from key columns.

    `arrives_by` names a key column (timestamp or timestamp string) that mostly increases across
    writes. Its min/max range is recorded per write so that later writes can skip those files.
    """

    name: str
    schema: StructType
    key: Sequence[str] = ()
    partition: Callable[[], Column] = lambda: lit("all")
    version: int = 1
    file_format: str = "parquet"
    file_options: Mapping[str, str] = field(default_factory=dict)
    arrives_by: str | None = None


class KeyBounds(NamedTuple):
    """Pruning bounds for a set of keys: partitions, and min/max per time column as strings."""

    partitions: set[str]
    ends: dict[str, list[str]]


@dataclass
class _Commit:
    """A table snapshot: the files in `segments`, excluding those in `retired`.

    `written` lists the segments added by the latest write, from micro-batch `batch_id`.
    `ranges` holds the min/max of `arrives_by` per segment, where known.
    """

    number: int
    definition: dict
    segments: list[str] = field(default_factory=list)
    retired: list[str] = field(default_factory=list)
    written: list[str] = field(default_factory=list)
    batch_id: int | None = None
    ranges: dict[str, list[str]] = field(default_factory=dict)


class Table:
    """A table defined by a spec under a root directory. Reads as empty until the first write.

    Input rows for a write must have unique keys and no nulls in key columns.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.key = list(spec.key)
        self.path = f"{root}/{spec.name}_v{spec.version}"
        self._journal = Journal(spark, f"{self.path}/commits")
        self._writers = Folder(spark, f"{self.path}/writers")
        self._definition = {"key": self.key, "schema": spec.schema.simpleString()}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._journal.last_number() > 0

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return not self._current().segments

    def is_being_written(self) -> bool:
        """Return whether a write has started and may still commit."""
        started_at = self._writers.last_modified(f"{self._journal.last_number() + 1}-*")
        return time.time() - started_at < ORPHAN_RETENTION.total_seconds()

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the latest write came from this micro-batch, which indicates a replay."""
        return self._current().batch_id == batch_id

    def partitions(self) -> set[str]:
        """Return the non-empty partitions."""
        return {_partition_of(segment) for segment in self._current().segments}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that `df` would be written to."""
        return {
            name for (name,) in df.select(self.spec.partition()).distinct().collect()
        }

    def reach_of(self, df: DataFrame, on: Sequence[str] | None = None) -> KeyBounds:
        """Compute pruning bounds for `df` over the table key, or over the `on` columns."""
        time_cols = [
            name
            for name in on or self.key
            if name == self.spec.arrives_by or self.spec.schema[name].dataType == TIME
        ]
        range_exprs = [
            array(F.min(name).cast(TEXT), F.max(name).cast(TEXT)) for name in time_cols
        ]
        partitions, *ranges = df.agg(
            collect_set(self.spec.partition()), *range_exprs
        ).first()
        return KeyBounds(set(partitions), dict(zip(time_cols, ranges, strict=True)))

    def write_number(self) -> int:
        """Return the latest commit number, or 0 before the first write."""
        return self._journal.last_number()

    def changed_partitions(self, since: int) -> set[str]:
        """Return the partitions modified after commit number `since`."""
        previous = self._as_of(since)
        current = self._current()
        changed_paths = {*previous.segments, *previous.retired} ^ {
            *current.segments,
            *current.retired,
        }
        return {_partition_of(path.split("/")[1]) for path in changed_paths}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        current = self._current()
        segments = (
            current.segments
            if partitions is None
            else _filter_segments(current.segments, partitions)
        )
        return self._load(segments, current.retired)

    def read_last_write(self) -> DataFrame:
        """Read the rows added by the latest write."""
        return self._load(self._current().written)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the partitions that `df` would be written to."""
        return self.read(() if self.is_empty() else self.partitions_of(df))

    def read_matching(
        self, df: DataFrame, on: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the rows that match `df` on the table key, or on the `on` columns."""
        on = list(on or self.key)
        return self._possible_matches(df, on).join(
            df.select(*on).distinct(), on, "left_semi"
        )

    def read_within(self, reach: KeyBounds) -> DataFrame:
        """Read the rows within the given bounds, so a batch avoids shuffling a whole day."""
        return self._load_within(self._current(), reach)

    def read_since(self, since: int, until: int | None = None) -> DataFrame:
        """Read the live rows that were written or rewritten after commit number `since`."""
        snapshot = self._current() if until is None else self._as_of(until)
        new_segments = [
            segment
            for segment in snapshot.segments
            if int(segment.partition("-")[0]) > since
        ]
        return self._load(new_segments, snapshot.retired)

    def stream_write_numbers(self) -> DataFrame:
        """Return a stream with the `number` of each commit."""
        return self.spark.readStream.json(
            f"{self._journal.folder.path}/*.json", "number bigint"
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append rows whose keys are known to be new and return them as written."""
        with self._committing(batch_id) as commit:
            commit.written = self._write(df, commit)
            commit.segments += commit.written
        return self._load(commit.written)

    def replace_all(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the rows as written."""
        with self._committing() as commit:
            commit.segments = commit.written = self._write(df, commit)
        return self._load(commit.written)

    def upsert(
        self,
        df: DataFrame,
        remove: DataFrame | None = None,
        batch_id: int | None = None,
        reach: KeyBounds | None = None,
    ) -> DataFrame:
        """Delete rows matching a key in `df` or `remove`, insert `df`, and return the new rows.

        Pass bounds covering all these keys as `reach` to skip the scan that computes them.
        """
        with self._committing(batch_id) as commit:
            commit.written = self._write(df, commit)
            written_df = self._load(commit.written)
            keys_df = written_df.select(*self.key)
            if remove is not None:
                keys_df = keys_df.unionByName(remove.select(*self.key))
            candidate_segments = _filter_segments(
                commit.segments, set(map(_partition_of, commit.written))
            )
            if reach is None and (
                candidate_segments or (commit.segments and remove is not None)
            ):
                reach = self.reach_of(keys_df)
            if reach is not None:
                self._drop_keys(keys_df, reach, commit)
                if self.spec.arrives_by in reach.ends:
                    commit.ranges |= dict.fromkeys(
                        commit.written, reach.ends[self.spec.arrives_by]
                    )
            commit.segments += commit.written
        return written_df

    def upsert_changes(self, df: DataFrame) -> DataFrame:
        """Upsert only new or changed rows and return every input key with its `action`."""
        if self.is_empty():
            return self.upsert(df).select(*self.key, lit("inserted").alias("action"))
        with cached(df):
            diff_df = materialize(with_upsert_action(df, self.read_near(df), self.key))
        self.upsert(diff_df.filter("action != 'unchanged'"))
        return diff_df.select(*self.key, "action")

    def insert_missing(self, df: DataFrame) -> DataFrame:
        """Insert and return the rows with new keys. Existing rows are never modified."""
        with self._committing() as commit:
            if commit.segments:
                existing_df = self._possible_matches(df, self.key)
                df = materialize(df.join(existing_df, self.key, "left_anti"))
            if not commit.segments or not df.isEmpty():
                commit.written = self._write(df, commit)
                commit.segments += commit.written
        return self._load(commit.written)

    def delete(self, df: DataFrame) -> None:
        """Delete the rows that match a key in `df`."""
        with self._committing() as commit:
            self._drop_keys(df.select(*self.key), self.reach_of(df), commit)

    def compact(self, max_segments: int = MAX_SEGMENTS) -> set[str]:
        """Compact each partition exceeding `max_segments` to one segment; return those partitions.

        Metadata about the latest write is preserved, so a stream can still replay its last batch.
        """
        with self._committing(carries_on=True) as commit:
            segment_counts = Counter(map(_partition_of, commit.segments))
            fragmented_partitions = {
                partition
                for partition, count in segment_counts.items()
                if count > max_segments
            }
            if fragmented_partitions:
                df = self._load(
                    _filter_segments(commit.segments, fragmented_partitions),
                    commit.retired,
                )
                unchanged_segments = _filter_segments(
                    commit.segments, segment_counts.keys() - fragmented_partitions
                )
                commit.segments = unchanged_segments + self._write(df, commit)
        return fragmented_partitions

    def unused_folders(self) -> list[str]:
        """Return directories of superseded or aborted writes, for a retention job to delete."""
        current = self._current()
        referenced_dirs = {
            segment.partition("/")[0] for segment in current.segments + current.written
        }
        return [
            f"{self.path}/data/{name}"
            for name in Folder(self.spark, f"{self.path}/data").names()
            if name not in referenced_dirs
            and int(name.partition("-")[0]) <= current.number
        ]

    def _possible_matches(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        return (
            self.read(())
            if self.is_empty()
            else self.read_within(self.reach_of(df, on))
        )

    def _segments_within(self, snapshot: _Commit, reach: KeyBounds) -> list[str]:
        segments = _filter_segments(snapshot.segments, reach.partitions)
        if not segments or self.spec.arrives_by not in reach.ends:
            return segments
        low, high = reach.ends[self.spec.arrives_by]
        ranges = {
            segment: snapshot.ranges.get(segment, (low, high)) for segment in segments
        }
        return [
            segment
            for segment, (start, end) in ranges.items()
            if start <= high and low <= end
        ]

    def _load_within(self, snapshot: _Commit, reach: KeyBounds) -> DataFrame:
        df = self._load(self._segments_within(snapshot, reach), snapshot.retired)
        for name, bounds in reach.ends.items():
            data_type = self.spec.schema[name].dataType
            df = df.filter(
                col(name).between(*[lit(bound).cast(data_type) for bound in bounds])
            )
        return df

    def _current(self) -> _Commit:
        return self._as_of(self._journal.last_number())

    def _as_of(self, commit_number: int) -> _Commit:
        if not commit_number:
            return _Commit(0, self._definition)
        commit = _Commit(**self._journal.read(commit_number))
        if commit.definition != self._definition:
            raise ValueError(
                f"{self.path} has another key or schema; use a new version"
            )
        return commit

    @contextmanager
    def _committing(
        self, batch_id: int | None = None, carries_on: bool = False
    ) -> Iterator[_Commit]:
        """Yield the next commit for the caller to populate, and publish it if anything changed."""
        previous = self._current()
        commit = replace(deepcopy(previous), number=previous.number + 1)
        if not carries_on:
            commit.written, commit.batch_id = [], batch_id
        with self._writers.temporary_file(f"{commit.number}-{uuid.uuid4().hex}", {}):
            yield commit
            live_segments = set(commit.segments)
            commit.retired = [
                file for file in commit.retired if _segment_of(file) in live_segments
            ]
            commit.ranges = {
                name: bounds
                for name, bounds in commit.ranges.items()
                if name in live_segments
            }
            has_changes = (commit.segments, commit.retired) != (
                previous.segments,
                previous.retired,
            )
            if has_changes or batch_id is not None or not previous.number:
                self._journal.write(commit.number, asdict(commit))

    def _write(self, df: DataFrame, commit: _Commit) -> list[str]:
        dir_name = f"{commit.number:09d}-{uuid.uuid4().hex}"
        folder = Folder(self.spark, f"{self.path}/data/{dir_name}")
        cast_exprs = [
            f"CAST(`{column.name}` AS {column.dataType.simpleString()}) AS `{column.name}`"
            for column in self.spec.schema
        ]
        output_df = df.selectExpr(*cast_exprs).withColumn("part", self.spec.partition())
        # Salt, as all rows may share one day. Spark merges small partitions and splits large ones.
        salt = pmod(
            F.hash(*(self.key or self.spec.schema.names)), lit(_SPLITS_PER_PARTITION)
        )
        rebalanced_df = output_df.withColumn("_share", salt).hint(
            "rebalance", "part", "_share"
        )
        writer = rebalanced_df.drop("_share").write.partitionBy("part")
        writer.options(**self.spec.file_options).save(
            folder.path, self.spec.file_format
        )
        return [f"{dir_name}/{part}" for part in folder.names()]

    def _drop_keys(self, keys_df: DataFrame, reach: KeyBounds, commit: _Commit) -> None:
        """Tombstone files containing a key in `keys_df`; copy their other rows to new segments."""
        if not self._segments_within(commit, reach):
            return
        existing_df = self._load_within(commit, reach).selectExpr(
            *self.key, f"{_RELATIVE_PATH_EXPR} AS _file"
        )
        matched_df = existing_df.join(keys_df, self.key, "left_semi")
        matched_files = sorted(
            file for (file,) in matched_df.select("_file").distinct().collect()
        )
        if not matched_files:
            return
        affected_segments = sorted(set(map(_segment_of, matched_files)))
        retained_df = (
            self._load(affected_segments)
            .filter(_is_from_files(matched_files))
            .join(keys_df, self.key, "left_anti")
        )
        new_segments = self._write(retained_df, commit)
        if all(segment in commit.ranges for segment in affected_segments):
            bounds = [
                bound
                for segment in affected_segments
                for bound in commit.ranges[segment]
            ]
            commit.ranges |= dict.fromkeys(new_segments, [min(bounds), max(bounds)])
        commit.segments += new_segments
        commit.retired += matched_files
        tombstone_counts = Counter(map(_segment_of, commit.retired))
        for segment in affected_segments:
            file_count, _ = Folder(
                self.spark, f"{self.path}/data/{segment}"
            ).file_count_and_size()
            if tombstone_counts[segment] == file_count:
                commit.segments.remove(segment)

    def _load(
        self, segments: Sequence[str], excluded_files: Sequence[str] = ()
    ) -> DataFrame:
        if not segments:
            return create_local_df(self.spark, [], self.spec.schema)
        reader = self.spark.read.schema(self.spec.schema).options(
            **self.spec.file_options
        )
        paths = [f"{self.path}/data/{segment}" for segment in segments]
        df = reader.load(paths, self.spec.file_format)
        requested_segments = set(segments)
        excluded_files = [
            file for file in excluded_files if _segment_of(file) in requested_segments
        ]
        return df.filter(~_is_from_files(excluded_files)) if excluded_files else df


def _is_from_files(files: Sequence[str]) -> Column:
    return expr(f"{_RELATIVE_PATH_EXPR} IN ({', '.join(map(repr, files))})")


def _segment_of(file: str) -> str:
    return file.rpartition("/")[0]


def _partition_of(segment: str) -> str:
    return segment.rpartition("=")[2]


def _filter_segments(segments: Sequence[str], partitions: Collection[str]) -> list[str]:
    return [segment for segment in segments if _partition_of(segment) in partitions]
