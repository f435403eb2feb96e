"""WARC payload deduplication and resolution of revisit records to their original responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.columns import text_or_empty
from tillstar.llm.joins import skew_aware_lookup
from tillstar.llm.warc_files import HEADER_FIELDS
from tillstar.operators.frames import union_all
from tillstar.operators.joins import lookup_join
from tillstar.operators.sieve import split_by_possible_match
from tillstar.sources.scratch import materialize

# The profile that WARC 1.1 defines for a revisit of identical content.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_COLUMNS = [*HEADER_FIELDS, "http_headers", "payload"]
_REVISIT_FIELDS = ["profile", "refers_to_id", "refers_to_url", "refers_to_date"]


def build_response_records(pages_df: DataFrame, fetch_date: str) -> DataFrame:
    """Build a response record per (``page_id``, ``url``, ``html``) row, with an ISO ``fetch_date``.

    The payload is the UTF-8 encoded HTML, or empty if null. A null URL becomes ``about:blank``.
    """
    payload = text_or_empty("html").cast("binary")
    http_headers = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.octet_length(payload),
    )
    columns = {
        "record_type": F.lit("response"),
        "record_id": _generate_record_id(),
        "date": F.lit(fetch_date),
        "url": F.coalesce("url", F.lit("about:blank")),
        "payload_digest": payload_digest(payload),
        **dict.fromkeys(_REVISIT_FIELDS, F.lit(None).cast("string")),
        "content_type": F.lit("application/http; msgtype=response"),
        "page_id": F.col("page_id").cast("long"),
        "http_headers": http_headers.cast("binary"),
        "payload": payload,
    }
    return pages_df.select(*(column.alias(name) for name, column in columns.items()))


def payload_digest(payload: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(payload, 256))


def deduplicate(records_df: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Regenerate response IDs and digests, and replace duplicate payloads with revisit records.

    Among identical payloads of at least ``min_bytes``, the smallest ``page_id`` (nulls last) remains
    a response. Ties are broken by URL and date, and exactly one remains even for identical rows.
    Only headers are shuffled to select it. Run :func:`restore_responses` on existing archives first.
    """
    hashed_df = records_df.select(*_COLUMNS).withColumn(
        "payload_digest", payload_digest(F.col("payload"))
    )
    meets_min_size = F.octet_length("payload") >= min_bytes
    sort_keys = [
        F.isnull("page_id").alias("unnamed"),
        "page_id",
        "url",
        "date",
        "http_headers",
    ]

    headers_df = hashed_df.where(meets_min_size).drop("payload", "record_id")
    headers_df = materialize(
        headers_df.withColumn("serial", F.monotonically_increasing_id())
    )
    groups_df = headers_df.groupBy("payload_digest").agg(
        F.min(F.struct(*sort_keys, "serial")).alias("original"),
        F.count("*").alias("copies"),
    )
    dup_groups_df = materialize(
        groups_df.where(F.col("copies") > 1).withColumn(
            "original_id", _generate_record_id()
        )
    )
    duplicates_df = lookup_join(headers_df, dup_groups_df, "payload_digest").where(
        "serial != original.serial"
    )
    revisits_df = duplicates_df.withColumns(
        {
            "record_type": F.lit("revisit"),
            "record_id": _generate_record_id(),
            "profile": F.lit(IDENTICAL_PAYLOAD_PROFILE),
            "refers_to_id": F.col("original_id"),
            "refers_to_url": F.col("original.url"),
            "refers_to_date": F.col("original.date"),
            "payload": F.lit(b""),
        }
    )

    # Small payloads can be pre-filter false positives. Give each its own group so none is dropped.
    candidates_df, unmatched_df = split_by_possible_match(
        hashed_df.drop("record_id"), dup_groups_df, "payload_digest"
    )
    keyed_df = candidates_df.withColumn(
        "apart", F.when(~meets_min_size, F.monotonically_increasing_id())
    )
    first_record = F.min_by(
        F.struct(*candidates_df.columns), F.struct(*sort_keys)
    ).alias("first")
    originals_df = (
        keyed_df.groupBy("payload_digest", "apart").agg(first_record).select("first.*")
    )
    originals_df = originals_df.join(dup_groups_df, "payload_digest", "left")
    return union_all(
        df.select(*_COLUMNS)
        for df in (
            unmatched_df.withColumn("record_id", _generate_record_id()),
            originals_df.withColumn(
                "record_id", F.coalesce("original_id", _generate_record_id())
            ),
            revisits_df,
        )
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return the headers and resolved payload metadata of all responses and revisits.

    ``payload_bytes`` and ``sha256`` are computed from the stored payload. For a revisit,
    ``original`` holds the ``page_id`` and ``record_id`` of the response with the same digest, using
    the smallest ``page_id`` if several match. All three columns are null if no response matches.
    """
    headers_df = materialize(
        _filter_captures(records_df).select(
            *HEADER_FIELDS,
            F.struct(
                F.octet_length("payload").cast("long").alias("payload_bytes"),
                F.sha2("payload", 256).alias("sha256"),
            ).alias("content"),
        )
    )
    resolved_df = _join_original_content(headers_df, "content")
    return resolved_df.select(*HEADER_FIELDS, "content.*", "original")


def restore_responses(records_df: DataFrame) -> DataFrame:
    """Return responses and revisits as full responses. An orphaned revisit fails the job."""
    resolved_df = _join_original_content(
        _filter_captures(records_df).select(*_COLUMNS), "payload"
    )
    orphan_error = F.raise_error(
        F.concat_ws(" ", F.lit("no response for revisit"), "record_id")
    )
    return resolved_df.select(*_COLUMNS).withColumns(
        {
            "record_type": F.lit("response"),
            "payload": F.coalesce("payload", orphan_error),
            **dict.fromkeys(_REVISIT_FIELDS, F.lit(None).cast("string")),
        }
    )


def _filter_captures(records_df: DataFrame) -> DataFrame:
    return records_df.where(F.col("record_type").isin("response", "revisit"))


def _join_original_content(captures_df: DataFrame, content_col: str) -> DataFrame:
    """Replace each revisit's ``content_col`` with the value from its ``original`` response."""
    is_revisit = F.col("record_type") == "revisit"
    responses_df = captures_df.where(~is_revisit)
    revisits_df = materialize(captures_df.where(is_revisit).drop(content_col))
    candidates_df, _ = split_by_possible_match(
        responses_df, revisits_df, "payload_digest"
    )
    original = F.struct("page_id", "record_id").alias("original")
    first_record = F.min_by(
        F.struct(original, content_col), F.struct(F.isnull("page_id"), original)
    )
    originals_df = candidates_df.groupBy("payload_digest").agg(
        first_record.alias("first")
    )
    originals_df = originals_df.select("payload_digest", "first.*")
    resolved_df = skew_aware_lookup(
        revisits_df, originals_df, "payload_digest", probe=revisits_df
    )
    return resolved_df.unionByName(responses_df, allowMissingColumns=True)


def _generate_record_id() -> Column:
    return F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))
