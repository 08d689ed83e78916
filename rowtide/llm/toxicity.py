"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The scaling follows Wang and Manning: Baselines and bigrams, 2012. It lets the model learn a discriminative n-gram
from few examples. Unlike word features, character n-grams also match inflected and compound insults.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm import arrays
from rowtide.llm.shards import settle, sanitize_text
from rowtide.streaming.runner import cached

SHORTEST, LONGEST = 4, 7

# N-grams are hashed to this many bits, which bounds the count table regardless of corpus size.
HASH_BITS = 22

# Feature selection keeps the top-scoring n-grams that a G-test associates with a label at p < 0.01.
MIN_SIGNIFICANCE_SCORE = 6.63
MAX_FEATURES = 2**15

# Smoothing pseudocount per n-gram, split between the classes in proportion to their total observed counts.
PRIOR_COUNT = 10.0

# Feature counts are normalized per thousand characters, after adding this padding to the text length.
_LENGTH_PADDING = 300

_FIT_ROWS_PER_TASK = 20_000
_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class Features:
    """The hashed n-grams selected as model features, with their log-count ratios."""

    grams: np.ndarray
    ratios: np.ndarray

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse (row, feature, value) arrays for a chunk of ``texts``, sorted by row and feature."""
        is_feature = np.zeros(2**HASH_BITS, bool)
        is_feature[self.grams] = True
        row, gram, count, length = map(
            np.concatenate, zip(*_count_ngrams(texts, is_feature))
        )
        feature = np.searchsorted(self.grams, gram)
        return (
            row,
            feature,
            self.ratios[feature] * np.log1p(1000 * count / (length + _LENGTH_PADDING)),
        )

    def vectors(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectorize batches of ``text`` and ``label`` into ``label``, ``indices`` and ``values``."""
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in _chunk_slices(batch["text"])
        ):
            row, feature, value = self.of(chunk["text"])
            offsets = np.searchsorted(row, np.arange(len(chunk) + 1)).astype(np.int32)
            indices, values = (
                pa.ListArray.from_arrays(offsets, flat)
                for flat in (feature.astype(np.int32), value)
            )
            yield pa.record_batch(
                {"label": chunk["label"], "indices": indices, "values": values}
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with at most ``MAX_FEATURES`` weights, small enough to serialize with each task."""

    features: Features
    weights: np.ndarray
    bias: float

    def probability(self, text: str = "text") -> Column:
        """Return the probability that each full text is toxic. Null and empty texts are scored by the bias alone."""

        def score(texts: pa.Array) -> pa.Array:
            margin = np.full(len(texts), self.bias)
            for chunk in _chunk_slices(texts):
                row, feature, value = self.features.of(texts[chunk])
                margin[chunk] += np.bincount(
                    row, value * self.weights[feature], chunk.stop - chunk.start
                )
            return pa.array(np.exp(-np.logaddexp(0, -margin)))

        return F.arrow_udf(score, "double")(sanitize_text(text))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 if the score is at least 0.5), replacing any columns with those names."""
        scored = docs.withColumn("score", self.probability())
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Return the rows that score below 0.5, unchanged."""
        return docs.filter(self.probability() < 0.5)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_labels: int = 200_000, penalty: float = 0.3
) -> ToxicityModel:
    """Train on the full ``text`` of the ``docs`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    At most ``max_labels`` labels are sampled, by lowest id hash. This limit lets them be broadcast, so the corpus
    is read once and never shuffled. ``penalty`` is the L2 regularization strength: it scales half the squared
    weights relative to the summed loss. Class weights are balanced, so both classes carry the same total weight.

    Labels with a null id or any other value are ignored, and conflicting labels resolve to toxic. Documents are
    not deduplicated. If either class has no examples, or no n-gram is significant, every text is scored with the
    smoothed fraction of toxic examples, which is below 0.5 if there are none. Other columns are ignored.
    """
    valid_labels = labels.filter(
        F.isnotnull("doc_id") & F.col("toxic").cast("int").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("label")
    )
    sampled_labels = settle(doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_labels))
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    examples = settle(examples.select(sanitize_text().alias("text"), "label")).coalesce(
        parallelism
    )

    n_clean, n_toxic = examples.agg(
        *[F.count_if(F.col("label") == label) for label in (0, 1)]
    ).first()
    features = _select_features(examples)
    if not len(features.grams):
        return ToxicityModel(
            features, np.empty(0), math.log((n_toxic + 0.5) / (n_clean + 1))
        )
    vectors = examples.mapInArrow(
        features.vectors, "label int, indices array<int>, values array<double>"
    )
    vectors = settle(vectors).coalesce(
        math.ceil((n_clean + n_toxic) / _FIT_ROWS_PER_TASK)
    )
    return ToxicityModel(
        features,
        *_fit_logistic_regression(
            vectors, len(features.grams), n_clean / n_toxic, penalty / (2 * n_clean)
        ),
    )


def _fit_logistic_regression(
    vectors: DataFrame, n_features: int, toxic_weight: float, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression. Spark ML is imported lazily so that scoring tasks don't load it."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.linalg import VectorUDT

    # No built-in function creates a sparse vector, but a JSON round trip does so without leaving the JVM.
    sparse = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(n_features).alias("size"),
        "indices",
        "values",
    )
    schema = vectors.select("label").schema.add("features", VectorUDT())
    parsed = vectors.select(
        F.from_json(
            F.to_json(F.struct("label", sparse.alias("features"))), schema
        ).alias("row")
    )
    weight = F.when(F.col("label") == 1, toxic_weight).otherwise(1.0)
    # Standardizing the features would undo their scaling.
    regression = LogisticRegression(
        weightCol="weight", regParam=penalty, standardization=False, maxIter=60
    )
    with cached(parsed.select("row.*").withColumn("weight", weight)) as examples:
        model = regression.fit(examples)
    return model.coefficients.toArray(), model.intercept


def _select_features(examples: DataFrame) -> Features:
    """Select the most discriminative n-grams with a G-test on their per-class document frequencies."""
    partial_counts = examples.mapInArrow(
        _count_document_frequencies, "gram bigint, clean int, toxic int"
    )
    counts = settle(
        partial_counts.groupBy("gram").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    clean_total, toxic_total = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not clean_total or not toxic_total:
        return Features(np.empty(0, np.int64), np.empty(0))

    shares = {
        "clean": clean_total / (clean_total + toxic_total),
        "toxic": toxic_total / (clean_total + toxic_total),
    }
    doc_freq = F.col("clean") + F.col("toxic")
    g_score = 2 * sum(
        F.col(name) * F.log(F.greatest(name, F.lit(1)) / (doc_freq * shares[name]))
        for name in shares
    )
    clean_rate, toxic_rate = (
        F.col(name) / share + PRIOR_COUNT for name, share in shares.items()
    )
    top_grams = (
        counts.filter(g_score > MIN_SIGNIFICANCE_SCORE)
        .orderBy(g_score.desc(), "gram")
        .limit(MAX_FEATURES)
    )
    selected = (
        top_grams.select("gram", F.log(toxic_rate / clean_rate).alias("ratio"))
        .toArrow()
        .sort_by("gram")
    )
    return Features(selected["gram"].to_numpy(), selected["ratio"].to_numpy())


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_freq = np.zeros(2 << HASH_BITS, np.int32)
    for batch in batches:
        label = batch["label"].to_numpy()
        for row, gram, _, _ in _count_ngrams(batch["text"]):
            np.add.at(doc_freq, 2 * gram + label[row], np.int32(1))
    clean, toxic = doc_freq.reshape(-1, 2).T
    for gram in np.array_split(np.flatnonzero(clean + toxic), 16):
        yield pa.record_batch(
            {"gram": gram, "clean": clean[gram], "toxic": toxic[gram]}
        )


def _chunk_slices(texts: pa.Array) -> Iterator[slice]:
    return arrays.chunk_slices(arrays.byte_lengths(texts), _CHUNK_BYTES)


def _count_ngrams(
    texts: pa.Array, gram_mask: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (row, n-gram hash, count, text length) arrays per chunk, optionally filtered by ``gram_mask``.

    Texts are normalized to lowercase, with a single space between words and at both ends.
    """
    for chunk in arrays.chunk_slices(
        arrays.byte_lengths(texts) + 1, arrays.CHUNK_POSITIONS
    ):
        normalized = [
            f" {' '.join(text.lower().split())} " for text in texts[chunk].to_pylist()
        ]
        lengths = np.array([len(text) for text in normalized])
        ends = np.cumsum(lengths)
        code_points = np.frombuffer(
            "".join(normalized).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        rows = arrays.parent_indices(lengths)
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        packed_keys = []
        for size in range(1, LONGEST + 1):
            hashes = (hashes[:-1] + code_points[size - 1 :]) * arrays.GOLDEN
            if size >= SHORTEST:
                grams = (hashes >> 64 - HASH_BITS).view(np.int64)
                starts = (
                    np.arange(len(grams))
                    if gram_mask is None
                    else np.flatnonzero(gram_mask.take(grams))
                )
                starts = starts[starts + size <= ends[rows[starts]]]
                packed_keys.append(rows[starts] << HASH_BITS | grams[starts])
        keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
        yield chunk.start + (
            keys >> HASH_BITS
        ), keys & 2**HASH_BITS - 1, counts, lengths[keys >> HASH_BITS]
