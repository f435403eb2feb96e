"""From raw documents to packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input data directory.
All stages except the last preserve the input schema, including any extra columns.
Null text is treated as an empty string, and every stage accepts an empty DataFrame.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm import exact_dedup, mixing, packing, simhash, toxicity
from tillstar.llm.queries import (
    END_OF_DOCUMENT_ID,
    SOURCE_WEIGHTS,
    TOKENIZER_FILE,
    TOXICITY_THRESHOLD,
)
from tillstar.llm.tables import read_corpus_table, read_labels
from tillstar.llm.tokens import read_tokenizer
from tillstar.session import build_session
from tillstar.sources.scratch import scratch_scope, create_scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels and drop toxic documents. Keep all rows if no labels exist."""
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    model = toxicity.train(training_docs, read_labels(spark, sf_dir, "toxic"))
    return toxicity.drop_toxic(docs, model, TOXICITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest ID per group."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash and keep one row with the smallest ID per cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match source weights. Null counts as a source."""
    mix = mixing.plan_mix(docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    return mixing.apply_mix(docs, mix)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows into sequences, including each copy of a repeated document."""
    return packing.pack(
        docs, read_tokenizer(TOKENIZER_FILE), END_OF_DOCUMENT_ID
    ).pieces.drop("chunk")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_dir = create_scratch_folder(spark)
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(stage_dir, mode="append")
        docs = spark.read.schema(result.schema).parquet(stage_dir)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder of the documents and labels tables")
    parser.add_argument(
        "output", help="new Parquet table for the pieces of the sequences"
    )
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
