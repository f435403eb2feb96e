"""End-to-end queries for the corpus operators. Each takes a SparkSession and a data directory."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import (
    exact_dedup,
    line_dedup,
    mixing,
    packing,
    quality,
    revisits,
    secret_scan,
    simhash,
    toxicity,
    warc_files,
)
from tillstar.llm.tables import read_corpus_table, read_labels, table_path
from tillstar.llm.tokens import read_tokenizer
from tillstar.llm.training import in_fold
from tillstar.sources.scratch import create_scratch_folder

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to deduplicated WARC archives, read them back and return record metadata."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    records_df = revisits.build_response_records(
        pages_df, f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    archive_dir = f"{create_scratch_folder(spark)}/archives"
    warc_files.write_archives(revisits.deduplicate(records_df), archive_dir)
    return revisits.resolve_revisits(
        warc_files.read_archives(spark, archive_dir)
    ).select(
        "page_id",
        "payload_bytes",
        F.col("sha256").alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming exact deduplication and report which document is kept from each group."""
    source_path = table_path(data_dir, "documents")
    return exact_dedup.backfill(
        spark, source_path, create_scratch_folder(spark)
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a mix 1.5 times the corpus size."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    mix = mixing.plan_mix(
        docs_df, mixing.assign_round_robin_weights(docs_df, SOURCE_WEIGHTS)
    )
    return mix.taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line spans from the documents, keeping the first occurrence."""
    cleaned_df = line_dedup.remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    spans = F.transform("removed", lambda span: F.concat_ws(":", span.start, span.end))
    return cleaned_df.withColumn("removed", F.array_join(spans, ","))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest ID in its near-duplicate group."""
    groups_df = simhash.group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with one of five folds held out, then score all documents."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(5, 0)
    model = quality.train(
        docs_df, read_labels(spark, data_dir, "quality").where(~is_held_out)
    )
    return _to_predictions(
        quality.score_quality(docs_df, model), is_held_out, QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier with one of three folds held out, then score all documents."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(3, 1)
    model = toxicity.train(
        docs_df, read_labels(spark, data_dir, "toxic").where(~is_held_out)
    )
    return _to_predictions(
        toxicity.score_toxicity(docs_df, model), is_held_out, TOXICITY_THRESHOLD
    )


def _to_predictions(
    scores_df: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenised documents into 2,048-token sequences and return each piece's position."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return packing.pack(
        docs_df, read_tokenizer(TOKENIZER_FILE), END_OF_DOCUMENT_ID
    ).pieces.drop("chunk")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of the rule-based matches."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    secrets_df = secret_scan.scan_secrets(
        docs_df, secret_scan.train(secret_scan.generate_labelled_samples(docs_df))
    )
    rule_kinds = [rule.kind for rule in secret_scan.RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return secrets_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        F.sha2(format_spans(filter_spans(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
