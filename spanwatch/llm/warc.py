"""Deterministic sharded writer and reader for web archives (WARC).

Pages are range-partitioned by URL into shards, with bounds from a hash-based sample rather than
Spark's random one. A task writes each shard as gzip members, one per record, and rolls over to a
new file when the next member would not fit. Each file is written under a temporary name, then
renamed to include its digest, which makes task retries idempotent. The archive becomes visible once
its manifest is committed, and readers open only the files listed there.
"""

import gzip
import hashlib
import io
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    left,
    length,
    lit,
    lpad,
    sha2,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanwatch.llm.batches import SLICE_BYTES, sliced_udf, slice_texts
from spanwatch.llm.columns import null_to_empty, uniform
from spanwatch.llm.warc_records import build_page_record, parse_records
from spanwatch.operators.joins import lookup_join
from spanwatch.session import materialize, distribute_package, get_shuffle_partitions
from spanwatch.storage.files import Folder

_MANIFEST_SCHEMA = (
    "shard int, part int, file string, records long, bytes long, sha256 string"
)
_RECORD_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, refers_to long,"
    " payload binary, payload_bytes long, payload_digest string, file string"
)
_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 20
_SORTED_URL_CHARS = 200


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive file and shard settings. Shards exceed `shard_bytes` once `most_shards` is reached."""

    file_bytes: int = 64 * 1024 * 1024
    shard_bytes: int = 512 * 1024 * 1024
    fewest_shards: int = 24
    most_shards: int = 20_000
    min_revisit_bytes: int = 100
    date: str = "1970-01-01T00:00:00Z"


def write_archive(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row and return the manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id (nulls
    last, ties broken by URL) becomes a response record, and the rest, including duplicates of that
    row, become revisit records. Null HTML is written as an empty payload, null ids and URLs
    round-trip as null, and invalid URI characters are percent-encoded. Other columns are ignored.
    Empty input produces an empty archive. A record larger than `file_bytes` gets its own file.

    `folder` must be an absolute path or URI shared by all executors, with no existing archive.
    """
    spark = pages.sparkSession
    distribute_package(spark)
    if Folder(spark, f"{folder}/manifest").has("_SUCCESS"):
        raise FileExistsError(f"{folder} already holds an archive")
    payload = null_to_empty("html").cast("binary")
    hex_id = lpad(F.hex("page_id"), 16, "0")
    sort_key = concat_ws(
        " ", left(null_to_empty("url"), lit(_SORTED_URL_CHARS)), hex_id
    )
    records = pages.select(
        col("page_id").cast("long"),
        "url",
        sort_key.alias("place"),
        payload.alias("payload"),
        length(payload).cast("long").alias("payload_bytes"),
        sha2(payload, 256).alias("payload_digest"),
    )
    index = materialize(records.drop("payload"))
    bounds_bc = spark.sparkContext.broadcast(_compute_shard_bounds(index, layout))

    def assign_shards(sort_keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_left(bounds_bc.value, key) for key in sort_keys.to_pylist()],
            pa.int32(),
        )

    schema = to_arrow_schema(StructType.fromDDL(_MANIFEST_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[part] for batch in batches for part in slice_texts(batch["payload"])
        )
        rows = (row for part in slices for row in part.to_pylist())
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            manifest_entries = list(_write_shard(folder, shard, shard_rows, layout))
            yield pa.RecordBatch.from_pylist(manifest_entries, schema)

    (
        _deduplicate_payloads(records, index, layout.min_revisit_bytes)
        .withColumn("shard", sliced_udf(assign_shards, "int")("place"))
        .repartitionById(len(bounds_bc.value) + 1, "shard")
        .sortWithinPartitions("place", "url", "payload_digest")
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
        .write.mode("append")
        .json(f"{folder}/manifest")
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files of a committed archive with their record counts, sizes and digests."""
    if not Folder(spark, f"{folder}/manifest").has("_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no committed archive")
    # Deduplicate, because retrying a write that was interrupted mid-commit lists some files twice.
    return spark.read.schema(_MANIFEST_SCHEMA).json(f"{folder}/manifest").distinct()


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's records. Revisit records have a payload size and digest but no payload.

    Files are streamed. The read fails on any mismatch in digests, file size or record count.
    """
    distribute_package(spark)
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            records = _read_file(folder, entry)
            sized_records = (
                (len(record["payload"] or b"") + _HEADER_BYTES, record)
                for record in records
            )
            for chunk in _split_by_size(sized_records, SLICE_BYTES):
                yield pa.RecordBatch.from_pylist(list(chunk), schema)

    manifest = read_manifest(spark, folder).repartition(get_shuffle_partitions(spark))
    return manifest.mapInArrow(read_partition, _RECORD_SCHEMA)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read `page_id`, `url` and `html` from an archive, resolving revisits to the original HTML."""
    records = read_records(spark, folder).withColumn(
        "html", col("payload").cast("string")
    )
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop("html")
    payloads = responses.select("payload_digest", "html").hint("merge")
    resolved_revisits = revisits.join(payloads, "payload_digest")
    return responses.unionByName(resolved_revisits).select("page_id", "url", "html")


def _compute_shard_bounds(index: DataFrame, layout: ArchiveLayout) -> list[str]:
    """Return the largest sort key of each shard except the last, from a size-weighted sample."""
    record_bytes = col("payload_bytes") + _HEADER_BYTES
    (total_bytes,) = index.agg(zeroifnull(F.sum(record_bytes))).first()
    num_shards = min(
        max(-(-total_bytes // layout.shard_bytes), layout.fewest_shards),
        layout.most_shards,
    )
    sampled = index.where(
        uniform("place") * total_bytes
        < record_bytes * (num_shards * _SAMPLES_PER_SHARD)
    )
    sort_keys = sorted(
        row.place for row in sampled.select("place").distinct().collect()
    )
    return sorted(
        {
            sort_keys[len(sort_keys) * i // num_shards]
            for i in range(1, num_shards)
            if sort_keys
        }
    )


def _deduplicate_payloads(
    records: DataFrame, index: DataFrame, min_bytes: int
) -> DataFrame:
    """Add the `original` page of each duplicated payload and null out the payload on other pages."""
    page_order = struct(col("page_id").isNull().alias("unnamed"), "page_id", "url")
    originals = (
        index.where(col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.min(page_order).alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .select("payload_digest", "copies", "original.page_id", "original.url")
        .withColumnsRenamed({"page_id": "first_id", "url": "first_url"})
    )
    original = struct(col("first_id").alias("page_id"), col("first_url").alias("url"))
    is_duplicate = col("copies").isNotNull() & (original != struct("page_id", "url"))
    return (
        lookup_join(records, originals, ["payload_digest"], ["place"], "left")
        .withColumn("payload", when(~is_duplicate, col("payload")))
        .withColumn("original", when(col("copies").isNotNull(), original))
        .drop("copies", "first_id", "first_url")
    )


def _split_by_size(
    sized_items: Iterable[tuple[int, object]], max_size: int
) -> Iterator[Iterator]:
    """Split items into consecutive chunks of at most `max_size`. Oversized items get their own."""

    def assign_chunk_ids() -> Iterator[tuple[int, object]]:
        chunk_id = chunk_size = 0
        for size, item in sized_items:
            if chunk_size and chunk_size + size > max_size:
                chunk_id, chunk_size = chunk_id + 1, 0
            chunk_size += size
            yield chunk_id, item

    return (
        map(itemgetter(1), items)
        for _, items in groupby(assign_chunk_ids(), itemgetter(0))
    )


def _iter_gzip_members(pages: Iterable[dict], date: str) -> Iterator[bytes]:
    for _, identical_pages in groupby(
        pages, itemgetter("page_id", "url", "payload_digest")
    ):
        for occurrence, page in enumerate(identical_pages):
            if occurrence == 0 and page["payload"] is not None:
                page["original"] = None
            yield gzip.compress(
                build_page_record(page, date, occurrence), compresslevel=6, mtime=0
            )


def _write_shard(
    folder: str, shard: int, pages: Iterable[dict], layout: ArchiveLayout
) -> Iterator[dict]:
    fs, root = FileSystem.from_uri(folder)
    fs.create_dir(root)
    sized_members = (
        (len(member), member) for member in _iter_gzip_members(pages, layout.date)
    )
    for part, members in enumerate(_split_by_size(sized_members, layout.file_bytes)):
        temp_path = f"{root}/_{uuid.uuid4().hex}.open"
        digest = hashlib.sha256()
        num_records = 0
        num_bytes = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as out:
            for member in members:
                out.write(member)
                digest.update(member)
                num_records, num_bytes = num_records + 1, num_bytes + len(member)
        sha256 = digest.hexdigest()
        filename = f"pages-{shard:05d}-{part:05d}-{sha256[:16]}.warc.gz"
        fs.move(temp_path, f"{root}/{filename}")
        yield dict(
            shard=shard,
            part=part,
            file=filename,
            records=num_records,
            bytes=num_bytes,
            sha256=sha256,
        )


def _read_file(folder: str, entry: dict) -> Iterator[dict]:
    fs, root = FileSystem.from_uri(folder)
    path, num_records = f"{root}/{entry['file']}", 0
    with fs.open_input_stream(path, compression="gzip") as stream:
        for num_records, record in enumerate(
            parse_records(io.BufferedReader(stream, 1 << 20)), start=1
        ):
            yield record | {"file": entry["file"]}
    if (num_records, fs.get_file_info(path).size) != (entry["records"], entry["bytes"]):
        raise ValueError(f"{path} is not the file that the manifest describes")
