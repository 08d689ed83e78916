"""Interpolated modified Kneser-Ney language models, one per language, stored and applied as tables.

Smoothing follows Chen and Goodman: An empirical study of smoothing techniques for language modeling, 1998.
Each n-gram is packed into one integer: a leading 1 bit, then its symbols from oldest to newest. A right shift
therefore yields its context, and the empty context is 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm import arrays, shards
from rowtide.llm.shards import decompress, uncompressed_sizes, settle
from rowtide.operators.skew import skew_join

BLOCK_BYTES = 32 * 2**20

# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_SYMBOL_BITS = {"byte": 8, "word": 20}
_CHUNK_BYTES = 2**19


@dataclass(frozen=True)
class NGramConfig:
    """Settings for splitting text into n-grams of ``order`` symbols, each a UTF-8 ``byte`` or a hashed ``word``.

    Bytes need no tokenizer, suit scripts without spaces and are never out of vocabulary. Words capture more context,
    but their tables are about ten times as large. An n-gram holds up to seven bytes or three words.
    """

    unit: str = "byte"
    order: int = 5

    def __post_init__(self) -> None:
        if self.unit not in _SYMBOL_BITS or not 1 <= self.order <= 62 // self.bits:
            raise ValueError(f"n-grams of {self.order} {self.unit}s are not supported")

    @property
    def bits(self) -> int:
        return _SYMBOL_BITS[self.unit]

    @property
    def vocabulary(self) -> int:
        """Vocabulary size. The last symbol marks end of text; one extra symbol, never predicted, pads the start."""
        return 2**self.bits - 1

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each symbol, including end of text, and the number of n-grams per text."""
        if self.unit == "byte":
            symbols, offsets = arrays.flatten_strings(texts)
        else:
            words, counts = arrays.word_hashes(texts)
            symbols = words % (self.vocabulary - 1)
            offsets = arrays.sizes_to_offsets(counts)
        sizes = np.diff(offsets) + 1
        symbols = np.insert(symbols, offsets[1:], self.vocabulary - 1).astype(np.int64)
        start_offsets = arrays.sizes_to_offsets(sizes)[:-1]
        grams = symbols | 1 << self.bits * self.order
        for lag in range(1, self.order):
            symbols = np.roll(symbols, 1)
            symbols[start_offsets] = self.vocabulary
            grams |= symbols << self.bits * lag
        return grams, sizes

    def ending(self, grams: np.ndarray | Column, length: int) -> np.ndarray | Column:
        """Return the suffix of ``length`` symbols of each n-gram."""
        leading_bit = 1 << self.bits * length
        return grams % leading_bit + leading_bit

    def count(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the n-grams of each ``language`` in each batch of ``text``."""
        for batch in batches:
            for language in pc.unique(batch["language"]):
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                chunks = arrays.chunk_slices(arrays.byte_lengths(texts), _CHUNK_BYTES)
                grams, counts = np.hstack(
                    [
                        np.unique(self.of(texts[chunk])[0], return_counts=True)
                        for chunk in chunks
                    ]
                )
                codes, uniques = pd.factorize(grams)
                totals = np.bincount(codes, counts).astype(np.int64)
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(uniques)),
                        "gram": uniques,
                        "count": totals,
                    }
                )

    def needed(self, docs: pa.Table) -> pa.Table:
        """Return the distinct n-grams and contexts of every length needed to score a single-language block."""
        top_order = self._different(docs)
        suffixes = [
            arrays.distinct(self.ending(top_order, length))
            for length in range(1, self.order + 1)
        ]
        grams = arrays.distinct(
            np.concatenate([*suffixes, *[suffix >> self.bits for suffix in suffixes]])
        )
        return pa.table(
            {
                **{
                    name: pa.repeat(docs[name][0], len(grams))
                    for name in ("shard", "language")
                },
                "gram": grams,
            }
        )

    def score(self, docs: pa.Table, counts: pa.Table) -> pa.Table:
        """Compute the perplexity of each document in a block, using the model rows for the keys from :meth:`needed`."""
        top_order = self._different(docs)
        log_probs = np.log(self.probabilities(top_order, counts))
        index = pd.Index(top_order)
        sizes = []
        mean_log_probs = []
        for grams, chunk_sizes in self._in_pieces(docs):
            positions = index.get_indexer(grams)
            mean_log_probs.append(
                np.add.reduceat(
                    log_probs[positions], arrays.sizes_to_offsets(chunk_sizes)[:-1]
                )
                / chunk_sizes
            )
            sizes.append(chunk_sizes)
        perplexity = (
            np.exp(-np.concatenate(mean_log_probs))
            if len(counts)
            else pa.nulls(len(docs), pa.float64())
        )
        passthrough_cols = {"doc_id": docs["doc_id"], "lang": docs["lang"]}
        return pa.table(
            {
                **passthrough_cols,
                "n_symbols": np.concatenate(sizes) - 1,
                "perplexity": perplexity,
            }
        )

    def probabilities(self, grams: np.ndarray, counts: pa.Table) -> np.ndarray:
        """Interpolate from the uniform distribution up to the full order, skipping unseen contexts."""
        model_grams = counts["gram"].combine_chunks()
        discounted, total, backoff_mass = (
            np.append(counts[name].fill_null(0).to_numpy(), 0)
            for name in ("kept", "total", "freed")
        )
        probability = np.full(len(grams), 1 / self.vocabulary)
        for length in range(1, self.order + 1):
            suffix = self.ending(grams, length)
            gram_idx, context_idx = (
                pc.index_in(keys, model_grams).fill_null(len(model_grams)).to_numpy()
                for keys in (suffix, suffix >> self.bits)
            )
            numerator = discounted[gram_idx] + backoff_mass[context_idx] * probability
            np.divide(
                numerator,
                total[context_idx],
                out=probability,
                where=total[context_idx] > 0,
            )
        return probability

    def _different(self, docs: pa.Table) -> np.ndarray:
        return arrays.distinct(
            np.concatenate(
                [arrays.distinct(grams) for grams, _ in self._in_pieces(docs)]
            )
        )

    def _in_pieces(self, docs: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in arrays.chunk_slices(
            uncompressed_sizes(docs["text"]), _CHUNK_BYTES
        ):
            yield self.of(decompress(docs["text"][chunk]))


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model for each language in the training data.

    ``counts`` has one row per ``language`` (a hash of its name) and ``gram``. ``kept`` is the discounted count. For
    a gram used as a context, ``total`` sums the counts of its continuations and ``freed`` sums their discounts.
    """

    ngrams: NGramConfig
    counts: DataFrame

    def perplexities(
        self, docs: DataFrame, block_bytes: int = BLOCK_BYTES
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``lang``, ``n_symbols`` and ``perplexity`` under the model for its language.

        Documents are partitioned into single-language blocks. Each block joins its distinct n-grams with the counts,
        so even a frequent n-gram is looked up only once per block, and the model is never collected on one node.

        Null text is treated as empty and scored on the end-of-text symbol alone. Perplexity is null for languages
        the model has not seen. Other columns are ignored.
        """
        passthrough_cols = [
            F.col("doc_id").cast("bigint"),
            F.col("lang").cast("string"),
        ]
        texts = docs.select(
            *passthrough_cols, _language_hash(), shards.sanitize_text().alias("text")
        )
        with_blocks = skew_join(
            texts, _blocks_by_language(texts, block_bytes), ["language"], "inner"
        )
        shard = F.col("first") + shards.hashed_shard(F.col("blocks"), "doc_id", "text")
        compressed_text = shards.compress_text(F.col("text")).alias("text")
        blocks = with_blocks.select(
            shard.cast("int").alias("shard"),
            "doc_id",
            "lang",
            "language",
            compressed_text,
        )

        lookup_keys = shards.map_shards(
            blocks, self.ngrams.needed, "shard int, language bigint, gram bigint"
        )
        block_counts = lookup_keys.join(self.counts, ["language", "gram"]).drop(
            "language"
        )
        output_schema = (
            "doc_id bigint, lang string, n_symbols bigint, perplexity double"
        )
        return shards.map_cogrouped_shards(
            blocks, block_counts, self.ngrams.score, output_schema
        )


def train(trusted: DataFrame, ngrams: NGramConfig = NGramConfig()) -> LanguageModel:
    """Train an unpruned model per ``lang`` on all ``text`` in ``trusted``. A null ``lang`` is a separate language."""
    texts = trusted.select(_language_hash(), shards.sanitize_text().alias("text"))
    partial_counts = texts.mapInArrow(
        ngrams.count, "language bigint, gram bigint, count bigint"
    )
    top_order_counts = settle(
        partial_counts.groupBy("language", "gram").agg(F.sum("count").alias("count"))
    )
    counts = top_order_counts.withColumn("length", F.lit(ngrams.order))
    if ngrams.order > 1:
        counts = counts.unionByName(
            settle(_continuation_counts(top_order_counts, ngrams))
        )

    discount = F.element_at("discounts", F.least("count", F.lit(3)).cast("int"))
    with_discounts = skew_join(
        counts, settle(_estimate_discounts(counts)), ["language", "length"], "inner"
    )
    gram_rows = with_discounts.select(
        "language", "gram", (F.col("count") - discount).alias("kept")
    )
    context = F.shiftright("gram", ngrams.bits).alias("gram")
    context_rows = with_discounts.select(
        "language", context, F.col("count").alias("total"), discount.alias("freed")
    )
    grouped = gram_rows.unionByName(context_rows, allowMissingColumns=True).groupBy(
        "language", "gram"
    )
    return LanguageModel(
        ngrams,
        settle(
            grouped.agg(
                *[F.sum(name).alias(name) for name in ("kept", "total", "freed")]
            )
        ),
    )


def _language_hash() -> Column:
    return F.xxhash64(F.col("lang").cast("string")).alias("language")


def _continuation_counts(top_order_counts: DataFrame, ngrams: NGramConfig) -> DataFrame:
    """Count the distinct symbols that precede each lower-order n-gram."""
    gram = F.col("gram")
    extensions = [
        F.struct(
            F.lit(length).alias("length"),
            ngrams.ending(gram, length).alias("gram"),
            ngrams.ending(gram, length + 1).alias("extended"),
        )
        for length in range(1, ngrams.order)
    ]
    distinct_extensions = top_order_counts.select(
        "language", F.inline(F.array(*extensions))
    ).distinct()
    return distinct_extensions.groupBy("language", "gram", "length").count()


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate three ``discounts`` per language and length from how many n-grams have a count of 1, 2, 3 and 4."""
    count_of_counts = {k: F.count_if(F.col("count") == k) for k in (1, 2, 3, 4)}
    base = F.try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])
    estimates = F.array(
        *[
            k
            - (k + 1) * base * F.try_divide(count_of_counts[k + 1], count_of_counts[k])
            for k in (1, 2, 3)
        ]
    )
    is_valid = F.forall(estimates, lambda estimate: estimate > 0)
    discounts = F.when(is_valid, estimates).otherwise(F.lit(list(FALLBACK_DISCOUNTS)))
    return counts.groupBy("language", "length").agg(discounts.alias("discounts"))


def _blocks_by_language(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Compute the number of ``blocks`` and the ``first`` block id per ``language``.

    The unpartitioned windows process only one row per language.
    """
    sizes = texts.groupBy("language").agg(
        F.sum(F.octet_length("text") + 1).alias("size")
    )
    bytes_per_core = (
        F.sum("size").over(Window.partitionBy())
        / texts.sparkSession.sparkContext.defaultParallelism
    )
    blocks = sizes.select(
        "language",
        F.ceil(F.col("size") / F.least(bytes_per_core, F.lit(block_bytes))).alias(
            "blocks"
        ),
    )
    return settle(
        blocks.withColumn(
            "first", F.sum("blocks").over(Window.orderBy("language")) - F.col("blocks")
        )
    )
