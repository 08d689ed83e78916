"""Remove boilerplate lines that repeat across a site's pages, such as menus, footers and cookie notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.shards import settle
from rowtide.operators.skew import skew_join


def url_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without the ``www.`` prefix, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def remove_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 5,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of the pages from the same ``host``.

    A line must also appear on at least ``min_pages`` pages, or a small site would lose all its text. Lines are
    compared after trimming spaces, tabs and carriage returns, and counted once per page. Blank lines are always kept.

    Returns every row with its cleaned ``text``, ``n_lines`` and ``n_removed_lines``; input columns with these names
    are overwritten and others are preserved. Each row counts as a page, including duplicates, and pages with a null
    host are grouped as one site. Null text stays null and has zero lines. Lines at exactly ``max_ratio`` are kept.
    """
    site = F.xxhash64(host).alias("site")
    pages = docs.select(site, F.struct("*").alias("page"))
    joined = skew_join(
        pages,
        _find_boilerplate_lines(docs.select(site, "text"), max_ratio, min_pages),
        ["site"],
    )

    lines = F.split("page.text", "\n")
    content_lines = F.filter(
        lines,
        lambda line: ~_sorted_array_contains(
            F.col("lines"), F.xxhash64(_trim_line(line))
        ),
    )
    cleaned = joined.select(
        "page", F.array_size(lines).alias("n_lines"), content_lines.alias("kept")
    )
    page = F.col("page").withField("text", F.array_join("kept", "\n"))
    page = page.withField("n_lines", F.zeroifnull("n_lines").cast("bigint"))
    page = page.withField(
        "n_removed_lines",
        F.zeroifnull(F.col("n_lines") - F.array_size("kept")).cast("bigint"),
    )
    return cleaned.select(page.alias("page")).select("page.*")


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the sorted boilerplate line hashes (``lines``) for each ``site``.

    The array length is bounded by the site's average lines per page divided by ``max_ratio``, regardless of site size.
    """
    non_blank = F.filter(
        F.transform(F.split("text", "\n"), _trim_line), lambda line: line != ""
    )
    hashes = pages.select(
        "site",
        F.explode(
            F.array_distinct(F.transform(non_blank, lambda line: F.xxhash64(line)))
        ),
    )
    counts = (
        hashes.toDF("site", "line")
        .groupBy("site", "line")
        .count()
        .filter(F.col("count") >= min_pages)
    )
    totals = settle(pages.groupBy("site").agg(F.count("*").alias("total")))
    frequent = skew_join(settle(counts), totals, ["site"], "inner").filter(
        F.col("count") / F.col("total") > max_ratio
    )
    return settle(
        frequent.groupBy("site").agg(
            F.sort_array(F.collect_list("line")).alias("lines")
        )
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Test membership with a binary search, which avoids quadratic cost on sites with long pages."""

    def search_step(index: Column, bit: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, next_index) <= value, next_index).otherwise(
            index
        )

    bits = F.sequence(
        F.ceil(F.log2(F.array_size(sorted_array))).cast("int"), F.lit(0), F.lit(-1)
    )
    return F.get(sorted_array, F.aggregate(bits, F.lit(0), search_step)).eqNullSafe(
        value
    )
