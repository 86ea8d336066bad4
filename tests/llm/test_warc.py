"""Test that WARC archives round-trip and are deterministic regardless of input partitioning."""

import gzip
import hashlib
from collections import Counter

import pytest

from spanwatch.llm import queries, warc
from tests.llm.corpus import create_df, prose, with_clashing_columns

SMALL_LAYOUT = warc.ArchiveLayout(file_bytes=3000, fewest_shards=3)
SHARED_HTML = f"<p>{prose(1)}</p>"
# Synthetic pages, including one whose payload looks like the start of a WARC record.
PAGES = [
    *[
        (i, f"https://example.org/{i * 7 % 40:02}", prose(100 + i))
        for i in range(10, 50)
    ],
    (3, "https://example.org/z", SHARED_HTML),
    (3, "https://example.org/z", SHARED_HTML),
    (4, "https://example.org/a", SHARED_HTML),
    (None, None, SHARED_HTML),
    (5, "https://example.org/tie", "é" * 49 + "x"),
    (6, "https://example.org/tie", "é" * 49 + "x"),
    (7, "https://example.org/tie", "é" * 50),
    (0, "https://example.org/tie", "é" * 50),
    (8, "", None),
    (-9, "https://example.org/long", "\r\n\r\nWARC/1.1\r\n" + prose(2, 200_000)),
]


def pages(spark, rows=PAGES):
    return create_df(spark, rows, "page_id long, url string, html string")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    pages_df = with_clashing_columns(pages(spark), "payload", "shard", "place")
    return (
        archive_dir,
        warc.write_archive(pages_df, str(archive_dir), SMALL_LAYOUT)
        .orderBy("file")
        .collect(),
    )


def test_pages_round_trip(spark, archive):
    actual = warc.read_pages(spark, str(archive[0])).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (i, url, html or "") for i, url, html in PAGES
    )


def test_large_duplicate_payloads_become_revisit_records_of_min_page_id(spark, archive):
    records = warc.read_records(spark, str(archive[0])).collect()
    revisits = Counter(
        (r.page_id, r.refers_to) for r in records if r.record_type == "revisit"
    )
    assert revisits == {(3, 3): 1, (4, 3): 1, (None, 3): 1, (7, 0): 1}
    assert len({record.record_id for record in records}) == len(PAGES)
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    for record in records:
        payload = payloads[record.page_id]
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == hashlib.sha256(payload).hexdigest()


def test_files_are_sorted_and_rolled_by_compressed_size(archive):
    archive_dir, manifest = archive
    assert max(entry.part for entry in manifest) > 0
    lines = []
    for entry in manifest:
        content = (archive_dir / entry.file).read_bytes()
        assert (len(content), hashlib.sha256(content).hexdigest()) == (
            entry.bytes,
            entry.sha256,
        )
        assert entry.bytes <= SMALL_LAYOUT.file_bytes or entry.records == 1
        lines += gzip.decompress(content).split(b"\r\n")
    urls = [line for line in lines if line.startswith(b"WARC-Target-URI: http")]
    assert urls == sorted(urls)
    record_ids = {
        line.split()[1] for line in lines if line.startswith(b"WARC-Record-ID: ")
    }
    assert {
        line.split()[1] for line in lines if line.startswith(b"WARC-Refers-To: ")
    } <= record_ids
    assert not list(archive_dir.glob("*.open"))


def test_output_is_independent_of_row_order_and_partitioning(spark, archive, tmp_path):
    manifest_df = warc.write_archive(
        pages(spark, PAGES[::-1]).repartition(5), str(tmp_path), SMALL_LAYOUT
    )
    assert manifest_df.orderBy("file").collect() == archive[1]


def test_reads_only_committed_and_uncorrupted_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        warc.read_records(spark, str(tmp_path))
    (tmp_path / "pages-00000-00000-left-by-a-failed-run.warc.gz").write_bytes(b"junk")
    entry = warc.write_archive(
        pages(spark, PAGES[:5]), str(tmp_path), SMALL_LAYOUT
    ).first()
    assert warc.read_records(spark, str(tmp_path)).count() == 5
    with pytest.raises(FileExistsError):
        warc.write_archive(pages(spark), str(tmp_path))

    path = tmp_path / entry.file
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"ka", b"ko"))
    )
    with pytest.raises(Exception, match="damaged"):
        warc.read_records(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert warc.write_archive(pages(spark, []), str(tmp_path)).count() == 0
    assert warc.read_records(spark, str(tmp_path)).count() == 0


def test_payload_digests_match_sample_pages(spark, samples):
    source_pages = spark.read.parquet(f"{samples}/sf0.01/pages.parquet").collect()
    records = queries.archive_pages(spark, f"{samples}/sf0.01").collect()
    digests = {
        page.page_id: hashlib.sha256(page.html.encode()).hexdigest()
        for page in source_pages
    }
    assert {record.page_id: record.payload_digest for record in records} == digests
