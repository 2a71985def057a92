"""Write pages as WARC 1.1 archives, and read archives in parallel by byte range.

Each record is a separate gzip member. A read task scans its split for the gzip magic bytes, validates a candidate
by decoding it, and then reads all records that start inside the split. No index is needed, and many tasks can
read one large archive.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.support.columns import pack_row_struct, digest, unpack_row_struct
from daybook.llm.support.storage import create_file, require_empty_folder, open_file
from daybook.llm.support.tasks import CHUNK_SIZE, Columns, map_batches, working_tables
from daybook.operators.joins import lookup_join
from daybook.runtime import materialize

# Extension header field for the page id. Field names are lowercased on read.
PAGE_ID_FIELD = "page-id"
RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, refers_to_id string, target_uri string, "
    "fields map<string, string>, http_head binary, payload binary, payload_digest string"
)

# The copies of a duplicated row are split into ranges of this size, each written by a single task.
COPIES_PER_RUN = 10_000

# Values fixed by the WARC 1.1, gzip and deflate specifications.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_MAX_STORED_BLOCK_BYTES = 65_535

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_LINE_ENDS = re.compile(rb"[\r\n]*")
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an archive offset are not a complete gzip member of WARC records."""


def write_warc(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row to an empty ``folder``, one archive per task, and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id becomes a ``response``
    and the others become ``revisit`` records that refer to it; null ids sort lowest. This also applies to duplicate
    rows, which each get their own record id. Smaller payloads are always responses. A null payload is written as
    empty, a null URL as ``about:blank``, and other columns are ignored. Empty input writes no archive.
    """
    target = require_empty_folder(pages.sparkSession, folder)
    uri = target.uri
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = (
        pages.select(
            F.col(id_col).alias("id"),
            F.col(url_col).alias("url"),
            payload.alias("payload"),
        )
        .withColumn("content", digest("payload"))
        .withColumn("name", digest(F.to_json(F.struct("id", "url", "content"))))
    )

    def write_archive(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        runs = (run for batch in batches for run in batch.to_pylist())
        records = (
            _build_page_record(run, copy_number, date)
            for run in runs
            for copy_number in range(run["first"], run["last"] + 1)
        )
        if first_record := next(records, None):
            with create_file(
                f"{uri}/part-{TaskContext.get().partitionId():05}.warc.gz"
            ) as archive:
                for count, record in enumerate(chain([first_record], records), start=1):
                    archive.write(zlib.compress(record, wbits=_GZIP_WBITS))
            yield ([count],)

    with working_tables(pages.sparkSession) as persist:
        # Choose revisit targets from hashes alone, so the copies of a common payload are never shuffled to one task.
        row_counts = persist(
            rows.filter(F.length("payload") >= min_revisit_bytes)
            .groupBy("content", "id", "name")
            .count()
        )
        payload_groups = row_counts.groupBy("content").agg(
            F.max(F.struct("id", "name"))["name"].alias("original"),
            F.sum("count").alias("copies"),
        )
        payload_groups = persist(payload_groups.filter("copies > 1"))
        originals = lookup_join(
            row_counts,
            payload_groups,
            ["content"],
            "inner",
            ["name"],
            key_size="copies",
        )
        output_rows = _count_copies(rows).join(
            originals.select("name", "original"), "name", "left"
        )
        record_count = (
            map_batches(_split_copy_ranges(output_rows), write_archive, "records long")
            .agg(F.sum("records"))
            .first()[0]
        )
    (target / "_SUCCESS").write_bytes(b"")
    return record_count or 0


def _count_copies(rows: DataFrame) -> DataFrame:
    first_values = (F.first(name).alias(name) for name in ("id", "url", "payload"))
    return rows.groupBy("name").agg(*first_values, F.count("*").alias("copies"))


def _split_copy_ranges(rows: DataFrame) -> DataFrame:
    """Split each row's copies into ranges from ``first`` to ``last``. Only rows with several ranges are reshuffled."""
    runs = rows.withColumn(
        "first", F.expr(f"explode(sequence(1, copies, {COPIES_PER_RUN}))")
    )
    runs = runs.withColumn(
        "last", F.expr(f"least(first + {COPIES_PER_RUN - 1}, copies)")
    )
    skewed_runs = runs.filter(F.col("copies") > COPIES_PER_RUN).repartition(
        "name", "first"
    )
    return runs.filter(F.col("copies") <= COPIES_PER_RUN).union(skewed_runs)


def _record_id(name: bytes, copy_number: int) -> str:
    return f"<{uuid.uuid5(uuid.UUID(bytes=name), str(copy_number)).urn}>"


def _sha1(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _escape_header_value(value: object) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), str(value))


def _build_page_record(page: dict, copy_number: int, date: str) -> bytes:
    payload = page["payload"]
    is_revisit = page["original"] is not None and (page["name"], copy_number) != (
        page["original"],
        1,
    )
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["name"], copy_number),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_value(page["url"] or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{_sha1(payload)}",
    }
    if page["id"] is not None:
        fields[PAGE_ID_FIELD.title()] = _escape_header_value(page["id"])
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["original"], 1),
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def read_warc(spark: SparkSession, path: str, split_bytes: int = 64 << 20) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``path`` in byte-range splits, returning one ``RECORD_SCHEMA`` row per record.

    ``offset`` is the start of the record's gzip member. An HTTP record's block is split into ``http_head`` and
    ``payload`` without decoding; any other block is all payload. ``payload_digest`` is the payload's base32 SHA-1,
    computed on read. A folder with no archives returns no rows. Corrupt data fails the job with the file and offset.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(path)
    )
    starts = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes).cast("long"))
    )
    splits = files.filter("length > 0").select("path", starts.alias("start"))

    def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            with open_file(split["path"]) as file:
                rows, buffered_bytes = [], 0
                for record in _ArchiveReader(file, split["path"]).records(
                    split["start"], split["start"] + split_bytes
                ):
                    rows.append((split["path"], *record.columns()))
                    buffered_bytes += len(record.block) + 64 * len(record.fields)
                    if buffered_bytes >= CHUNK_SIZE:
                        yield list(zip(*rows))
                        rows, buffered_bytes = [], 0
                if rows:
                    yield list(zip(*rows))

    return map_batches(
        splits.repartition(_task_count(files, split_bytes)), read_splits, RECORD_SCHEMA
    )


def _task_count(files: DataFrame, split_bytes: int) -> int:
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    return max(
        total_bytes // max(split_bytes, _READ_BYTES),
        files.sparkSession.sparkContext.defaultParallelism,
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``original``, a struct of ``columns`` from the response each revisit refers to; null for other records.

    ``records`` is materialized, so select only the needed columns first. A revisit whose response is missing gets null.
    """
    records = materialize(records)
    responses = records.filter("record_type = 'response'").select(
        F.col("record_id").alias("wanted"), F.struct(*columns).alias("original")
    )
    rows = pack_row_struct(
        records, wanted=F.when(F.col("record_type") == "revisit", F.col("refers_to_id"))
    )
    revisits = rows.filter("wanted IS NOT NULL")
    resolved = lookup_join(
        revisits,
        responses.dropDuplicates(["wanted"]),
        ["wanted"],
        "left",
        ["row.record_id"],
    )
    all_rows = resolved.unionByName(
        rows.filter("wanted IS NULL"), allowMissingColumns=True
    )
    return unpack_row_struct(all_rows, {"original": F.col("original")})


@dataclass(frozen=True)
class _Record:
    offset: int
    fields: dict[str, str]
    block: bytes

    def columns(self) -> tuple:
        http_head, payload = None, self.block
        if self.fields.get("content-type", "").startswith("application/http"):
            separator = _BLANK_LINE.search(payload)
            http_head, payload = (
                (payload[: separator.start()], payload[separator.end() :])
                if separator
                else (payload, b"")
            )
        header_values = map(
            self.fields.get,
            ("warc-type", "warc-record-id", "warc-refers-to", "warc-target-uri"),
        )
        return (
            self.offset,
            *header_values,
            list(self.fields.items()),
            http_head,
            payload,
            _sha1(payload),
        )


class _ArchiveReader:
    """A buffered reader for an open ``.warc.gz`` file."""

    def __init__(self, file: pa.NativeFile, path: str) -> None:
        self._file = file
        self._path = path
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[_Record]:
        """Yield the records of all gzip members that start in ``[start, end)``."""
        offset = (
            next(filter(self._is_member, self._magic_offsets(start, end)), self._size)
            if start
            else 0
        )
        while offset < min(end, self._size):
            records, offset = self._member(offset)
            yield from records
        # The next split would silently skip members just before corrupt data, so this split must raise the error.
        self._follow_members(offset)

    def _magic_offsets(self, start: int, end: int) -> Iterator[int]:
        for chunk_start in range(start, min(end, self._size), _INFLATE_BYTES):
            chunk = self._read(
                chunk_start,
                min(_INFLATE_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1,
            )
            yield from (
                chunk_start + match.start() for match in re.finditer(_GZIP_MAGIC, chunk)
            )

    def _is_member(self, offset: int) -> bool:
        try:
            self._follow_members(offset)
        except CorruptArchiveError:
            return False
        return True

    def _follow_members(self, offset: int) -> None:
        """Validate consecutive gzip members from ``offset`` over more bytes than a stored deflate block can hold.

        This rules out false matches. A payload that is itself an archive appears verbatim in a stored block, but its
        members cannot be contiguous for that many bytes, or up to the end of the file.
        """
        lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end:
            _, offset = self._member(offset)

    def _member(self, offset: int) -> tuple[list[_Record], int]:
        """Return the records in the gzip member at ``offset`` and the offset of the next member."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        position = offset
        try:
            while not decompressor.eof:
                if not (compressed := self._read(position, _INFLATE_BYTES)):
                    raise ValueError("the file ends inside a member")
                position += len(compressed)
                content += decompressor.decompress(compressed)
                if not b"WARC/".startswith(content[:5]):
                    raise ValueError("a member holds no WARC record")
            return list(_parse_records(bytes(content), offset)), position - len(
                decompressor.unused_data
            )
        except (zlib.error, ValueError) as error:
            raise CorruptArchiveError(
                f"{self._path} at byte {offset}: {error}"
            ) from error

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        if (
            not self._buffer_start
            <= offset
            <= self._buffer_start + len(self._buffer) - length
        ):
            self._buffer, self._buffer_start = (
                self._file.read_at(min(_READ_BYTES, self._size - offset), offset),
                offset,
            )
        return self._buffer[
            offset - self._buffer_start : offset - self._buffer_start + length
        ]


def _parse_records(content: bytes, offset: int) -> Iterator[_Record]:
    position = 0
    while position < len(content):
        separator = _BLANK_LINE.search(content, position)
        if not (separator and content.startswith(b"WARC/", position)):
            raise ValueError("a record has no header")
        unfolded = re.sub(
            r"\r?\n[ \t]+",
            " ",
            content[position : separator.start()].decode(errors="replace"),
        )
        lines = (line.partition(":") for line in unfolded.split("\n")[1:])
        fields = {
            name.strip().lower(): value.strip(" \t\r") for name, _, value in lines
        }
        end = separator.end() + int(fields.get("content-length", -1))
        if not separator.end() <= end <= len(content):
            raise ValueError("a record's Content-Length is missing or wrong")
        yield _Record(offset, fields, content[separator.end() : end])
        position = _LINE_ENDS.match(content, end).end()
