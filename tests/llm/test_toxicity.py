"""Tests for the toxicity classifier on held-out documents. The insults are made-up words."""

import math
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rowtide.llm.jobs import score_toxicity
from rowtide.llm.toxicity import train_toxicity
from tests.llm.support import (
    documents,
    random_text,
    make_table,
    with_conflicting_columns,
)
from tests.support.tables import collect_rows, stored_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["grinchwit", "dolthead", "pigwiffle"]


def remark(number):
    """Generate a sample text that contains an insult if `number` is a multiple of 4."""
    return f"{random_text(number, 20)} {Random(number).choice(INSULTS) if number % 4 == 0 else ''} {random_text(-number, 20)}"


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(202)]
    labels += [(0, 0), (None, 1), (1, None), (2, 7), (999, 1)]
    docs = documents(spark, [*map(remark, range(201)), None])
    return train_toxicity(
        docs, with_conflicting_columns(make_table(spark, labels, LABEL_SCHEMA))
    )


def test_generalizes_to_unseen_texts_and_insult_variants(spark, model):
    texts = [*map(remark, range(1000, 1040)), "You GRINCHWITS!", "superdoltheaded"]
    actual = collect_rows(model.score(documents(spark, texts)).orderBy("doc_id"))
    assert [row["predicted"] for row in actual] == [1, 0, 0, 0] * 10 + [1, 1]


def test_features_are_scaled_by_log_count_ratio(model):
    _, indices, values = model.features.of(pa.array(["dolthead"]))
    assert len(indices) == 7 + 6 + 5 + 4 and model.features.ratios[indices].min() > 2
    assert values == pytest.approx(
        model.features.ratios[indices] * values[0] / model.features.ratios[indices[0]]
    )


def test_edge_case_texts_are_scored_independently(spark, model):
    long_text = random_text("long", 100_000)
    texts = [
        None,
        "",
        " ",
        "a",
        "dolt",
        "head",
        "dolt",
        long_text,
        f"{long_text} {' '.join(INSULTS * 2000)}",
    ]
    docs = documents(spark, texts).coalesce(1)
    scores = [row["score"] for row in collect_rows(model.score(docs).orderBy("doc_id"))]
    assert scores[:4] == pytest.approx([1 / (1 + math.exp(-model.bias))] * 4)
    assert scores[4] == scores[6] and scores[7] < 0.5 < scores[8] <= 1
    clean_docs = model.drop_toxic(docs)
    assert clean_docs.columns == docs.columns and clean_docs.count() == sum(
        score < 0.5 for score in scores
    )


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(0, 0)], 0), ([(0, 1), (1, 1)], 1)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, predicted):
    docs = documents(spark, ["some text", "other text"])
    model = train_toxicity(docs, make_table(spark, labels, LABEL_SCHEMA))
    assert [row["predicted"] for row in collect_rows(model.score(docs))] == [
        predicted
    ] * 2
    assert model.score(docs.limit(0)).count() == 0


def test_job_is_accurate_on_held_out_labels(spark, large_dir):
    rows_by_id = {
        row["doc_id"]: row for row in collect_rows(score_toxicity(spark, large_dir))
    }
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    assert all(
        row["predicted"] == (row["score"] >= 0.5) and 0 <= row["score"] <= 1
        for row in rows_by_id.values()
    )
    labels = [
        label
        for label in stored_rows(large_dir, "labels")
        if rows_by_id[label["doc_id"]]["held_out"]
    ]
    y_true, y_pred = np.array(
        [
            (label["toxic"], rows_by_id[label["doc_id"]]["predicted"])
            for label in labels
        ],
        bool,
    ).T
    assert y_pred[y_true].mean() > 0.9 and y_pred[~y_true].mean() < 0.01
