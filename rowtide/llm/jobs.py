"""Predefined jobs, each applying one operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import secret_scan
from rowtide.llm.boilerplate import remove_boilerplate
from rowtide.llm.decontamination import flag_contaminated
from rowtide.llm.maxscore import quantize, top_k
from rowtide.llm.near_duplicates import cluster_near_duplicates
from rowtide.llm.packing import pack_separating_near_duplicates
from rowtide.llm.quality import classify_quality
from rowtide.llm.repeats import remove_duplicate_substrings
from rowtide.llm.tables import read_corpus_table
from rowtide.llm.toxicity import train_toxicity
from rowtide.llm.vocabulary import Vocabulary


def strip_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines repeated across many pages of the same source, and count the lines removed per document."""
    cleaned = remove_boilerplate(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_removed_lines")


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, even with different numbers, names or units."""
    return flag_contaminated(
        *[
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        ]
    )


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 bytes or more that appear in an earlier document, and report per-document statistics."""
    deduplicated = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on all documents labelled good, and whether to keep it."""
    docs = read_corpus_table(spark, data_dir, "documents")
    good_labels = read_corpus_table(spark, data_dir, "labels").filter(
        F.col("quality") == 1
    )
    # The labels grow with the corpus, so they are never broadcast.
    return classify_quality(
        docs, trusted=docs.join(good_labels.hint("shuffle_hash"), "doc_id", "semi")
    )


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Flag the 20% of documents whose labels are held out of classifier training for evaluation."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained on the labels that are not held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return model.score(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def search_embeddings(
    spark: SparkSession, data_dir: str, query_step: int = 50, k: int = 5
) -> DataFrame:
    """Find the top ``k`` matches among all embeddings for each one whose id is divisible by ``query_step``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % query_step == 0), vectors, k)


def report_secrets(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count each document's secrets by kind and list their spans, with a digest of the rule-based matches."""
    scanned = secret_scan.scan_secrets(
        read_corpus_table(spark, data_dir, "documents"), Vocabulary(spark, vocabulary)
    )

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_secrets(kind: str) -> Column:
        return F.size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")

    return scanned.select(
        "doc_id",
        *map(count_secrets, secret_scan.RULES),
        F.sha2(
            secret_scan.describe_spans(filter_secrets(*secret_scan.RULES)), 256
        ).alias("base_sha256"),
        secret_scan.describe_spans(F.col("secrets")).alias("spans"),
        count_secrets(secret_scan.RANDOM),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep in each cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def pack_documents(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack all tokens into training sequences, keeping same-source documents and near-duplicates in separate ones."""
    return pack_separating_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), Vocabulary(spark, vocabulary)
    )
