"""Tests that WARC archives of synthetic pages round-trip exactly, regardless of split boundaries."""

import gzip
import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from daybook.llm import warc
from daybook.llm.queries import warc_round_trip
from daybook.llm.queries_sql import ARCHIVED_PAGES_SQL
from daybook.llm.warc import read_warc, resolve_revisits, write_warc
from tests.helpers import (
    assert_matches_sql,
    data_dir,
    make_df,
    collect_rows,
    collect_values,
)
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
EDGE_CASE_PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (7, "http://b.example/", "<p>same</p>"),
    (7, "http://b.example/", "<p>same</p>"),
    (None, "http://c.example/", "<p>same</p>"),
    (2, None, None),
    (3, "http://d.example/ä b\r\nWARC-Type: forged", ""),
    (4, "", "\r\n\r\nWARC/1.1\r\n\r\n日本語"),
    (5, "http://long.example/", generate_text(300_000, 1)),
]


def member(block, level=6):
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nX-Note: folded\r\n line\r\nContent-Length: %d\r\n\r\n"
        % len(block)
    )
    return gzip.compress(header + block + b"\r\n\r\n", level)


def test_round_trip_matches_reference_sql(spark):
    assert_matches_sql(
        warc_round_trip(spark, data_dir("sf0.01")),
        ARCHIVED_PAGES_SQL,
        data_dir("sf0.01"),
    )


@pytest.mark.parametrize(
    "pages", [[*EDGE_CASE_PAGES, *[(9, None, "flood")] * 8], []], ids=["odd", "empty"]
)
def test_edge_case_pages_match_reference_sql(
    spark, tmp_path, pages, at_either_size, monkeypatch
):
    monkeypatch.setattr(warc, "COPIES_PER_RUN", 3)
    with_conflicting_columns(
        make_df(spark, pages, PAGE_SCHEMA), "name", "payload"
    ).write.parquet(f"{tmp_path}/pages.parquet")
    assert_matches_sql(
        warc_round_trip(spark, str(tmp_path)), ARCHIVED_PAGES_SQL, str(tmp_path)
    )


def test_payloads_round_trip_and_record_ids_are_unique(spark, tmp_path):
    output_dir = str(tmp_path / "a folder")
    assert write_warc(
        make_df(spark, EDGE_CASE_PAGES, PAGE_SCHEMA), output_dir, min_revisit_bytes=1
    ) == len(EDGE_CASE_PAGES)
    records = resolve_revisits(
        read_warc(spark, output_dir, split_bytes=50_000), ["payload"]
    )
    payloads = records.selectExpr("coalesce(original.payload, payload) AS payload")
    assert collect_values(payloads, "payload") == sorted(
        (html or "").encode() for *_, html in EDGE_CASE_PAGES
    )
    assert collect_values(records, "record_type") == ["response"] * 5 + ["revisit"] * 3
    assert len(set(collect_values(records, "record_id"))) == len(EDGE_CASE_PAGES)
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in Path(output_dir).glob("*.gz")
    )
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, EDGE_CASE_PAGES, PAGE_SCHEMA), output_dir)


@pytest.mark.parametrize("split_bytes", [1, 97, 10**6])
def test_each_record_belongs_to_exactly_one_split(spark, tmp_path, split_bytes):
    blocks = [generate_text(size, size).encode() for size in range(12)]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(member, blocks)))
    records = read_warc(spark, str(tmp_path), split_bytes).selectExpr(
        "offset", "payload", "fields['x-note']"
    )
    assert [row[1:] for row in collect_rows(records)] == [
        (block, "folded line") for block in blocks
    ]


def test_archive_nested_in_payload_is_not_parsed_as_records(spark, tmp_path):
    nested_archive = b"".join(
        member(random.Random(seed).randbytes(3_000)) for seed in range(50)
    )
    blocks = [
        b"first",
        nested_archive,
        b"\x1f\x8b\x08" * 50,
        nested_archive[:9_000],
        b"last",
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(member(block, level=0) for block in blocks)
    )
    records = collect_rows(
        read_warc(spark, str(tmp_path), split_bytes=5_000), "offset", "payload"
    )
    assert [payload for _, payload in records] == blocks


@pytest.mark.parametrize("split_bytes", [60, 10**6])
def test_raises_on_corrupt_record(spark, tmp_path, split_bytes):
    # The third gzip member is deliberately truncated.
    (tmp_path / "a.warc.gz").write_bytes(
        member(b"one") + member(b"two") + member(b"three")[:-9] + member(b"four")
    )
    with pytest.raises(PythonException, match="a.warc.gz at byte"):
        read_warc(spark, str(tmp_path), split_bytes).collect()
