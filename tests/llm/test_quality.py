"""Tests for perplexity scoring, checked against a reference Kneser-Ney model, and for quantile filtering."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rowtide.llm.jobs import score_quality
from rowtide.llm.kneser_ney import FALLBACK_DISCOUNTS, NGramConfig, train
from rowtide.llm.quality import classify_quality, flag_by_quantile
from tests.llm.support import random_text, make_table, with_conflicting_columns
from tests.support.tables import collect_rows, stored_rows

DOC_SCHEMA = "doc_id bigint, lang string, text string"


class ReferenceModel:
    def __init__(self, texts, ngrams):
        self.ngrams, self.levels = ngrams, []
        counts = Counter(gram for text in texts for gram in self.grams(text))
        for _ in range(ngrams.order):
            discounts = self.discounts(Counter(counts.values()))
            contexts = defaultdict(lambda: np.zeros(2))
            for gram, count in counts.items():
                contexts[gram[:-1]] += count, discounts[min(count, 3)]
            self.levels.insert(0, (counts, discounts, dict(contexts)))
            counts = Counter(gram[1:] for gram in counts)

    @staticmethod
    def discounts(count_of_counts):
        if count_of_counts[1] and count_of_counts[2] and count_of_counts[3]:
            base = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            estimates = [
                k - (k + 1) * base * count_of_counts[k + 1] / count_of_counts[k]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, *FALLBACK_DISCOUNTS]

    def grams(self, text):
        order = self.ngrams.order
        symbols = ["<s>"] * (order - 1) + [
            *(text.encode() if self.ngrams.unit == "byte" else text.split()),
            "</s>",
        ]
        return [
            tuple(symbols[start : start + order])
            for start in range(len(symbols) - order + 1)
        ]

    def perplexity(self, text):
        log_probs = []
        for gram in self.grams(text):
            probability = 1 / self.ngrams.vocabulary
            for order, (counts, discounts, contexts) in enumerate(self.levels, start=1):
                if gram[-order:-1] in contexts:
                    count, (total, backoff_mass) = (
                        counts[gram[-order:]],
                        contexts[gram[-order:-1]],
                    )
                    probability = (
                        count - discounts[min(count, 3)] + backoff_mass * probability
                    ) / total
            log_probs.append(math.log(probability))
        return math.exp(-sum(log_probs) / len(log_probs))


@pytest.mark.parametrize(
    "ngrams", [NGramConfig(), NGramConfig("word", 3)], ids=["bytes", "words"]
)
def test_perplexities_match_reference_model(spark, no_broadcast, ngrams):
    def make_text(seed, n_words):
        return " ".join(word[:3] for word in random_text(seed, n_words).split())

    train_rows = [(0, "en", make_text(seed, 150)) for seed in range(30)] + [
        (0, None, "tiny text"),
        (0, None, None),
    ] * 2
    eval_texts = [
        make_text(0, 150),
        make_text("new", 80),
        "TINY ?? text",
        "",
        None,
        make_text("long", 30_000),
    ]
    rows = [
        (doc_id, lang, text)
        for lang in ("en", None, "unseen")
        for doc_id, text in enumerate(eval_texts)
    ]
    rows += [rows[1], (None, "en", "ba")]
    model = train(
        with_conflicting_columns(make_table(spark, train_rows, DOC_SCHEMA)), ngrams
    )
    actual = collect_rows(
        model.perplexities(
            with_conflicting_columns(make_table(spark, rows, DOC_SCHEMA))
        )
    )

    ref_models = {
        lang: ReferenceModel(
            [text or "" for _, doc_lang, text in train_rows if doc_lang == lang], ngrams
        )
        for lang in ("en", None)
    }
    expected = {
        row[:2]: (
            ref_models[row[1]].perplexity(row[2] or "")
            if row[1] in ref_models
            else None
        )
        for row in rows
    }
    assert len(actual) == len(rows)
    assert {
        (row["doc_id"], row["lang"]): row["perplexity"] for row in actual
    } == pytest.approx(expected)

    context = ngrams.of(pa.array([make_text(0, 150)]))[0][20] >> ngrams.bits
    continuations = context << ngrams.bits | np.arange(ngrams.vocabulary)
    english_counts = model.counts.filter("language = xxhash64('en')").toArrow()
    assert ngrams.probabilities(continuations, english_counts).sum() == pytest.approx(1)


def test_threshold_is_per_language_and_keeps_ties(spark):
    scores = {
        "en": [1, 2, 3, 4],
        "de": [50, 60, 60, 60, 70],
        None: [5, 9],
        "unseen": [None],
    }
    rows = [(0, lang, 1, value) for lang, values in scores.items() for value in values]
    flagged = flag_by_quantile(
        make_table(
            spark, rows, "doc_id bigint, lang string, n_symbols int, perplexity double"
        ),
        0.5,
    )
    assert sorted(
        row["perplexity"] for row in collect_rows(flagged) if not row["keep"]
    ) == [3, 4, 9, 70]


def test_empty_input(spark):
    empty_df = make_table(spark, [], DOC_SCHEMA)
    single_row_df = make_table(spark, [(1, "en", "text")], DOC_SCHEMA)
    assert classify_quality(empty_df, single_row_df).count() == 0
    assert classify_quality(single_row_df, empty_df).select(
        "perplexity", "threshold", "keep"
    ).collect() == [(None, None, True)]


def test_job_rejects_mostly_low_quality_documents(spark, given_dir):
    rows_by_id = {
        row["doc_id"]: row for row in collect_rows(score_quality(spark, given_dir))
    }
    assert len(rows_by_id) == len(stored_rows(given_dir, "documents"))
    assert 0.9 <= np.mean([row["keep"] for row in rows_by_id.values()]) < 0.91
    keep_flags_by_label = defaultdict(list)
    for label in stored_rows(given_dir, "labels"):
        keep_flags_by_label[label["quality"]].append(
            rows_by_id[label["doc_id"]]["keep"]
        )
    assert (
        np.mean(keep_flags_by_label[1]) > 0.99 and np.mean(keep_flags_by_label[0]) < 0.5
    )
