"""Tests for boilerplate removal, based on the fraction of a site's pages that contain each line."""

import re

from rowtide.llm.boilerplate import remove_boilerplate, url_host
from rowtide.llm.jobs import strip_boilerplate_lines
from rowtide.llm.result_sql import STRIPPED_LINES_SQL
from tests.llm.support import corpus_sql, make_table, with_conflicting_columns
from tests.support.tables import assert_same_rows, get_physical_plan, collect_rows

PAGE_SCHEMA = "source string, text string"


def test_job_matches_reference_sql(spark, given_dir):
    expected = corpus_sql(given_dir, STRIPPED_LINES_SQL)
    assert any(row["n_removed_lines"] for row in expected)
    assert_same_rows(strip_boilerplate_lines(spark, given_dir), expected)


def test_removes_only_lines_above_max_ratio_per_site(spark, no_broadcast):
    pages = [
        ("a", "Menu\none\n\n Menu\t\r\nend", "one\n\nend", 5, 2),
        ("a", "Menu\n\ntwo", "\ntwo", 3, 1),
        ("a", "Menu", "", 1, 1),
        ("a", None, None, 0, 0),
        ("at the ratio", "Menu\nMenu\nMenu", "Menu\nMenu\nMenu", 3, 0),
        ("at the ratio", "Menu", "Menu", 1, 0),
        ("at the ratio", "", "", 1, 0),
        ("at the ratio", "menu", "menu", 1, 0),
        ("one page", "Menu", "Menu", 1, 0),
        *[(None, "same", "", 1, 1)] * 2,
    ]
    docs = with_conflicting_columns(
        make_table(spark, pages, PAGE_SCHEMA)
    ).withColumnRenamed("total", "n_lines")
    cleaned = remove_boilerplate(docs, max_ratio=0.5, min_pages=2)
    assert cleaned.columns == [*docs.columns, "n_removed_lines"]
    columns = ["source", "text", "n_lines", "n_removed_lines"]
    assert_same_rows(
        cleaned.select(*columns),
        [dict(zip(columns, [page[0], *page[2:]])) for page in pages],
    )


def test_skewed_site_is_salted_across_partitions(spark, no_broadcast):
    pages = [
        ("large" if page % 10 else f"site {page}", f"Menu\npage {page}")
        for page in range(2000)
    ]
    cleaned = remove_boilerplate(
        with_conflicting_columns(make_table(spark, pages, PAGE_SCHEMA))
    )
    assert re.search(r"hashpartitioning\(site#\w+, _salt", get_physical_plan(cleaned))
    assert {
        (row["source"] == "large", row["n_removed_lines"])
        for row in collect_rows(cleaned)
    } == {(True, 1), (False, 0)}


def test_removes_boilerplate_from_very_long_pages(spark):
    boilerplate = "\n".join(map(str, range(100_000)))
    cleaned = remove_boilerplate(
        make_table(
            spark,
            [("a", f"{boilerplate}\npage {page}") for page in range(5)],
            PAGE_SCHEMA,
        )
    )
    assert sorted(row["text"] for row in collect_rows(cleaned)) == [
        f"page {page}" for page in range(5)
    ]


def test_url_host_extracts_normalized_host(spark):
    urls = [
        ("https://WWW.Example.com/a",),
        ("http://m.example.com:80?x",),
        ("not a url",),
        (None,),
    ]
    hosts = make_table(spark, urls, "url string").select(url_host("url"))
    assert [host for (host,) in hosts.collect()] == [
        "example.com",
        "m.example.com",
        None,
        None,
    ]


def test_empty_input(spark):
    assert remove_boilerplate(make_table(spark, [], PAGE_SCHEMA)).count() == 0
