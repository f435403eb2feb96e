"""Read and write WARC 1.1 archives with per-record gzip compression.

All I/O goes through Spark's text source, so archives can be stored on any file system Spark
supports, a failed task leaves no partial file, and readers hold one record in memory at a time
rather than a whole archive.
"""

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.sources import files

# Maps record columns to WARC header field names. The last field is a custom extension.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
    "page_id": "WARC-Page-ID",
}

_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"(?im)^Content-Length:[ \t]*(\d+)")
_HTTP_CONTENT_TYPE = re.compile(rb"(?im)^Content-Type:[ \t]*application/http")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BATCH_BYTES = 4 * 2**20


def write_archives(records: DataFrame, output_dir: str, level: int = 1) -> None:
    """Write one archive per partition to a new directory, at the given gzip ``level``.

    ``records`` has the :data:`HEADER_FIELDS` columns, plus ``http_headers`` and ``payload``, which
    form the content block. Null fields are omitted, and line breaks in fields are percent-encoded.
    """

    def format_field(name: str, value: Column) -> Column:
        escaped = F.replace(
            F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        )
        return F.concat(F.lit(f"{name}: "), escaped)

    block_parts = [
        F.coalesce(column, F.lit(b"")) for column in ("http_headers", "payload")
    ]
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        *(
            format_field(name, F.col(column).cast("string"))
            for column, name in HEADER_FIELDS.items()
        ),
        format_field(
            "Content-Length", sum(map(F.octet_length, block_parts)).cast("string")
        ),
    )
    raw_record = F.concat(
        header.cast("binary"), F.lit(_BLANK_LINE), *block_parts, F.lit(_BLANK_LINE)
    )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [
                _unterminated_gzip_member(record.as_buffer(), level)
                for record in batch[0]
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    members = records.select(raw_record.alias("record")).mapInArrow(
        compress, "member binary"
    )
    members.select(F.col("member").cast("string")).write.text(
        output_dir, "none", lineSep="\0"
    )
    for part in files.list_entries(records.sparkSession, output_dir):
        files.move(
            records.sparkSession, part.path, part.path.removesuffix(".txt") + ".warc.gz"
        )


def _unterminated_gzip_member(record: pa.Buffer, level: int) -> bytes:
    """Gzip a record, omitting the final zero byte that the text writer adds as a line separator.

    That byte is the most significant byte of the uncompressed size. If it is nonzero, an empty
    gzip member is appended.
    """
    member = zlib.compress(record, level, _GZIP_WBITS)
    if member[-1]:
        member += zlib.compress(b"", level, _GZIP_WBITS)
    return member[:-1]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all ``.warc.gz`` files at a path as written, with their ``archive``.

    Records are framed by Content-Length, so a payload may contain arbitrary bytes. The job fails
    on corrupt gzip data, non-WARC content, or a final record truncated by four or more bytes.
    """
    texts = spark.read.text(
        path, lineSep=_BLANK_LINE.decode(), pathGlobFilter="*.warc.gz"
    )
    chunks = texts.select("_metadata.file_name", F.col("value").cast("binary"))
    records = chunks.mapInArrow(
        _parse_record_batches,
        "archive string, header string, http_headers binary, payload binary",
    )
    fields = {
        column: F.get(
            F.regexp_extract_all("header", F.lit(rf"(?i)\n{name}:[ \t]*([^\r]*)"), 1), 0
        )
        for column, name in HEADER_FIELDS.items()
    }
    fields["page_id"] = fields["page_id"].try_cast("long")
    return records.withColumns(fields).select(
        *fields, "http_headers", "payload", "archive"
    )


def _parse_record_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Parse chunks into records. Gzip files are not splittable, so chunks arrive in order."""
    column_names = ["archive", "header", "http_headers", "payload"]
    chunks = (row for batch in batches for row in zip(batch[0].to_pylist(), batch[1]))
    rows, buffered_bytes = [], 0
    for archive, archive_chunks in groupby(chunks, key=itemgetter(0)):
        for header, block in _iter_records(
            (chunk.as_py() for _, chunk in archive_chunks), archive
        ):
            head, sep, body = block.partition(_BLANK_LINE)
            block_parts = (
                (head + sep, body)
                if _HTTP_CONTENT_TYPE.search(header)
                else (b"", block)
            )
            rows.append((archive, header.decode(errors="replace"), *block_parts))
            buffered_bytes += len(header) + len(block)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), names=column_names)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), names=column_names)


def _iter_records(
    chunks: Iterable[bytes], archive: str
) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's header and content block from an archive split on blank lines."""
    buffer = bytearray()
    header = None
    content_length = 0
    for chunk in chunks:
        buffer += chunk + _BLANK_LINE
        if header is None:
            header = bytes(buffer.strip(b"\r\n")) or None
            buffer = bytearray()
            if header is not None:
                length_match = _CONTENT_LENGTH.search(header)
                if not (header.startswith(b"WARC/") and length_match):
                    raise ValueError(
                        f"{archive} holds something that is not a WARC record"
                    )
                content_length = int(length_match[1])
        elif len(buffer) > content_length:
            yield header, bytes(buffer[:content_length])
            header, buffer = None, buffer[content_length:]
    if header is not None:
        raise ValueError(f"{archive} ends inside a record")
