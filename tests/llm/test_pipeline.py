"""Tests that each pipeline stage applies its filter and retains clean documents. The insult and question are synthetic."""

import pytest

import corpus_pipeline
from rowtide.llm.shards import settle
from rowtide.llm.tables import SCHEMAS, read_corpus_table
from rowtide.sources import folders
from tests.llm.support import random_text, make_table, with_conflicting_columns
from tests.support.tables import collect_rows
from tests.test_lost_executors import simulate_executor_loss

QUESTION_TEMPLATE = "If {} buys {} apples at the market and eats half of them on the way home, how many are left?"


def write_folder(spark, data_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        make_table(spark, tables.get(name, []), SCHEMAS[name]).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.fixture
def planted(spark, tmp_path):
    texts = {
        doc_id: random_text(doc_id, 60) + "\nAccept cookies" * (doc_id % 2)
        for doc_id in range(100)
    }
    texts |= {
        doc_id: f"{random_text(doc_id, 40)} grinchwit" for doc_id in range(100, 130)
    }
    texts |= {
        200: texts[2],
        201: texts[3] + " more",
        202: f"{random_text(202, 30)} {QUESTION_TEMPLATE.format('Bo', 14)}",
    }
    texts |= {300: None, 301: "", 302: random_text(302, 50_000)}
    rows = [
        (doc_id, text, None, f"site{doc_id % 3}" if doc_id < 300 else None, None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, None, int(doc_id >= 100)) for doc_id in range(125)]
    benchmark = [(1, QUESTION_TEMPLATE.format("Al", 6)), (2, None)]
    return write_folder(
        spark,
        tmp_path,
        documents=[*rows, rows[0], (None,) * 5],
        labels=labels,
        benchmark=benchmark,
    )


def test_each_stage_drops_expected_rows_despite_executor_loss(
    spark, planted, monkeypatch
):
    original_write = folders.write_parquet

    def write_after_executor_loss(*args, **kwargs):
        simulate_executor_loss(spark)
        original_write(*args, **kwargs)

    monkeypatch.setattr(folders, "write_parquet", write_after_executor_loss)
    docs, dropped_ids = (
        with_conflicting_columns(read_corpus_table(spark, planted, "documents")),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        stage_input, docs = docs, settle(stage(spark, docs, planted))
        dropped_ids[name] = {
            row.doc_id
            for row in stage_input.select("doc_id")
            .exceptAll(docs.select("doc_id"))
            .collect()
        }
        assert name == "packing" or docs.columns == stage_input.columns
    assert dropped_ids == {
        "toxicity": set(range(100, 130)),
        "line_dedup": set(),
        "near_dedup": {None, 0, 200, 201, 301},
        "decontamination": {202},
        "packing": set(),
    }
    for row in collect_rows(stage_input.filter("text IS NOT NULL")):
        assert "cookies" not in row["text"] and row["n_chars"] == len(row["text"])


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path)).count() == 0
