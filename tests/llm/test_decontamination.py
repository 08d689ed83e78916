"""Tests for detecting benchmark items, verbatim or with different slot values. All questions are synthetic."""

import re

import pytest

from rowtide.llm.decontamination import (
    BROADCAST_BYTES,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from rowtide.llm.jobs import flag_benchmark_leaks
from tests.llm.support import (
    documents,
    random_text,
    make_table,
    with_conflicting_columns,
)
from tests.support.tables import get_physical_plan, collect_rows, stored_rows

QUESTION_TEMPLATE = (
    "{a} walks {x} {u} to school and {b} walks {y} {u} to the market. "
    "How much further does {c} have to go than {b} on the way there?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    a="Anna", b="Ben", c="Anna", x="5", y="3", u="km"
)
SHORT_QUESTION = "Which planet has the tallest volcano?"
ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, "Why not?"),
    (4, None),
    (5, ""),
    (6, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
]


def make_benchmark(spark, items=ITEMS):
    return with_conflicting_columns(
        make_table(spark, items, "item_id bigint, text string")
    )


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_flags_only_copies_and_consistent_variants(
    spark, no_broadcast, broadcast_bytes
):
    cases = [
        (f"{random_text(1, 50)} {ORIGINAL_QUESTION} {random_text(2, 50)}", 1, False),
        (ORIGINAL_QUESTION.upper().replace(" ", " \n"), 1, False),
        (ORIGINAL_QUESTION.title(), 1, False),
        (" ".join(ORIGINAL_QUESTION.split()[4:19]), 1, False),
        (f"{random_text(3, 100_000)} {SHORT_QUESTION.lower()}", 2, False),
        (
            QUESTION_TEMPLATE.format(
                a="Zoë", b="Raj", c="Zoë", x="1,200.5", y="twelve", u="miles"
            ),
            1,
            True,
        ),
        (
            QUESTION_TEMPLATE.format(
                a="anna", b="ben", c="anna", x="8", y="8", u="feet"
            ),
            1,
            True,
        ),
        (
            QUESTION_TEMPLATE.format(a="Zoë", b="Raj", c="Kim", x="7", y="2", u="km"),
            None,
            False,
        ),
        (
            QUESTION_TEMPLATE.format(a="Raj", b="Raj", c="Raj", x="7", y="2", u="km"),
            None,
            False,
        ),
        (" ".join(ORIGINAL_QUESTION.split()[4:14]), None, False),
        (" ".join(map(str, range(20, 60))), None, False),
        ("Why not? Which planet has the tallest trees?", None, False),
        ("", None, False),
        (None, None, False),
    ]
    docs = documents(spark, [text for text, *_ in cases])
    actual = collect_rows(
        flag_contaminated(
            docs, make_benchmark(spark), broadcast_bytes=broadcast_bytes
        ).orderBy("doc_id")
    )
    assert [(row["item_id"], row["reparameterised"]) for row in actual] == [
        case[1:] for case in cases
    ]
    assert [row["contaminated"] for row in actual] == [
        item_id is not None for _, item_id, _ in cases
    ]


def test_slot_values_can_differ_in_word_count(spark):
    template = (
        "{a} gave {b} {x} marbles and kept {y} of them. How many did {c} have at first?"
    )
    item = template.format(
        a="Anna Maria", b="Ben", c="Anna", x="twenty-two", y="twenty-five"
    )
    cases = [
        (item, 20, 20),
        (template.format(a="Raj", b="Zoë", c="Raj", x="7", y="9"), 20, 0),
        (
            template.format(
                a="Raj Patel",
                b="Zoë Van Dam",
                c="Raj",
                x="three hundred",
                y="1.5 million",
            ),
            20,
            0,
        ),
        (
            "Weekly Puzzle: "
            + template.format(a="Raj", b="Zoë", c="Raj", x="7", y="9"),
            20,
            0,
        ),
        (
            template.format(
                a="Raj Patel", b="Zoë", c="Kim Patel", x="three hundred", y="9"
            ),
            None,
            None,
        ),
    ]
    leaks = find_leaks(
        documents(spark, [text for text, *_ in cases]),
        make_benchmark(spark, [(1, item)]),
    )
    actual = {
        row["doc_id"]: (row["matched_words"], row["literal_words"])
        for row in collect_rows(leaks)
    }
    assert [actual.get(doc_id, (None, None)) for doc_id in range(len(cases))] == [
        case[1:] for case in cases
    ]


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_counts_fixed_words_across_full_alignment(spark, broadcast_bytes):
    sum_template = (
        "{} has {} dollars, {} has {} dollars and {} has {} dollars. What is the total?"
    )
    speed_template = "{} ran {} {} in {} minutes. How fast was she?"
    mean_template = "What is the mean of {}?"
    low_values, high_values = (
        ", ".join(map(str, range(start, start + 14))) for start in (1, 21)
    )
    items = [
        sum_template.format("Tom", 5, "Ann", 7, "Joe", 9),
        speed_template.format("Ann", 5, "km", 20),
        mean_template.format(low_values),
    ]
    cases = [
        (sum_template.format("Tom", 6, "Ann", 8, "Joe", 11), (0, 17)),
        (
            f"{random_text(1, 30)}. {sum_template.format('Raj', 2, 'Zoë Lee', 'forty-two', 'Kim', 3)} {random_text(2, 30)}",
            (0, 17),
        ),
        (speed_template.format("Zoë", 3, "miles", 25), (1, 11)),
        (mean_template.format(high_values), (2, 19)),
        (sum_template.format("Raj", 6, "Raj", 8, "Kim", 11), None),
        ("Zoë ran 3 miles in 25 minutes. How nice!", None),
        (high_values, None),
        (f"Take the mean of {high_values}.", None),
    ]
    docs = documents(spark, [text for text, _ in cases])
    leaks = find_leaks(
        docs, make_benchmark(spark, enumerate(items)), broadcast_bytes=broadcast_bytes
    )
    actual = sorted(
        (row["doc_id"], row["item_id"], row["matched_words"])
        for row in collect_rows(leaks)
    )
    assert actual == [(doc_id, *leak) for doc_id, (_, leak) in enumerate(cases) if leak]


def test_singular_and_plural_units_are_equivalent(spark):
    template = "{a} has {x}, {b} has {y} and {c} has {z}. How much more does {c} have than {b} at the end of the game?"
    item = template.format(
        a="Tom", b="Ann", c="Joe", x="5 dollars", y="7 dollars", z="9 dollars"
    )
    amounts = [
        ("1 dollar", "2 dollars", "3 dollars"),
        ("1 foot", "2 feet", "3 feet"),
        ("1 euro", "2 cents", "3 cents"),
    ]
    docs = documents(
        spark,
        [
            template.format(a="Raj", b="Zoë", c="Kim", x=x, y=y, z=z)
            for x, y, z in amounts
        ],
    )
    assert sorted(
        row["doc_id"]
        for row in collect_rows(find_leaks(docs, make_benchmark(spark, [(1, item)])))
    ) == [0, 1]


def test_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, SHORT_QUESTION),
        (1, SHORT_QUESTION),
        (None, SHORT_QUESTION),
        (2, "clean"),
        (2, "clean"),
        (3, None),
    ]
    docs = with_conflicting_columns(
        make_table(spark, rows, "doc_id bigint, text string")
    )
    benchmark = make_benchmark(
        spark, [(9, SHORT_QUESTION), (9, SHORT_QUESTION), (8, SHORT_QUESTION)]
    )
    flagged = (
        flag_contaminated(docs, benchmark)
        .orderBy("doc_id")
        .select("doc_id", "n_items", "item_id")
    )
    assert flagged.collect() == [
        (None, 2, 8),
        (1, 2, 8),
        (1, 2, 8),
        (2, 0, None),
        (2, 0, None),
        (3, 0, None),
    ]
    clean_docs = drop_contaminated(
        docs, make_benchmark(spark, [(None, SHORT_QUESTION)])
    )
    assert clean_docs.columns == docs.columns and sorted(
        row.doc_id for row in clean_docs.collect()
    ) == [2, 2, 3]


def test_empty_input(spark):
    assert flag_contaminated(documents(spark, []), make_benchmark(spark)).count() == 0
    assert (
        drop_contaminated(
            documents(spark, [SHORT_QUESTION]), make_benchmark(spark, [])
        ).count()
        == 1
    )


def test_no_python_runs_on_executors(spark):
    assert not re.search(
        "Python|Arrow|Pandas|RDD",
        get_physical_plan(find_leaks(documents(spark, ["a"]), make_benchmark(spark))),
    )


def test_job_flags_documents_with_13_gram_overlap(spark, given_dir):
    def extract_ngrams(text):
        words = re.findall(r"[^\W\d_]+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *[extract_ngrams(item["text"]) for item in stored_rows(given_dir, "benchmark")]
    )
    expected = {
        doc["doc_id"]: bool(extract_ngrams(doc["text"]) & benchmark_ngrams)
        for doc in stored_rows(given_dir, "documents")
    }
    assert any(expected.values())
    assert {
        row["doc_id"]: row["contaminated"]
        for row in collect_rows(flag_benchmark_leaks(spark, given_dir))
    } == expected
