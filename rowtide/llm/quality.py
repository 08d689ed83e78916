"""Perplexity-based quality filtering with a language model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.kneser_ney import NGramConfig, train
from rowtide.llm.shards import settle
from rowtide.operators.skew import skew_join

# Bins per unit of natural log perplexity. Binning keeps the number of values to rank small for any corpus size.
HISTOGRAM_BINS = 10_000


def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    quantile: float = 0.9,
    config: NGramConfig = NGramConfig(),
) -> DataFrame:
    """Score ``docs`` with a Kneser-Ney model trained on ``trusted``, and flag the best ``quantile`` per language.

    Returns ``doc_id``, ``lang``, ``n_symbols``, ``perplexity``, the language's ``threshold`` and ``keep`` for each
    row. Documents tied at the threshold are all kept. A null ``lang`` is treated as a separate language. Languages
    with no trusted text can't be scored, so their documents are kept with null perplexity and threshold. A null
    text is scored as an empty string, and duplicate rows are each counted. Other columns are ignored.
    """
    return flag_by_quantile(settle(train(trusted, config).perplexities(docs)), quantile)


def flag_by_quantile(scores: DataFrame, quantile: float) -> DataFrame:
    """Add ``threshold`` and ``keep`` to perplexity scores, using a per-language histogram of all documents."""
    if not 0 < quantile <= 1:
        raise ValueError("quantile must be above 0 and at most 1")
    binned = scores.select(
        *["doc_id", "lang", "n_symbols", "perplexity"],
        F.xxhash64("lang").alias("language"),
        F.ceil(F.log("perplexity") * HISTOGRAM_BINS).alias("grade"),
    )
    cutoff_bin = F.expr(
        f"percentile_disc({float(quantile)}D) WITHIN GROUP (ORDER BY grade)"
    )
    cutoffs = binned.groupBy("language").agg(cutoff_bin.alias("limit"))
    return skew_join(binned, settle(cutoffs), ["language"]).select(
        *["doc_id", "lang", "n_symbols", "perplexity"],
        F.exp(F.col("limit") / HISTOGRAM_BINS).alias("threshold"),
        F.coalesce(F.col("grade") <= F.col("limit"), F.lit(True)).alias("keep"),
    )
