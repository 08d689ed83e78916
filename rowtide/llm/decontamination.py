"""Detect documents that contain a benchmark question, verbatim or with different numbers, names and units.

Text is tokenized into words, ignoring punctuation and case. Its *template* replaces each number, name and unit,
even a multi-word one, with a typed placeholder, or *slot*: "Ann ran 5 km" and "Joe Lee ran twenty-two miles" are both
``<name> ran <number> <unit>``. Sliding windows over words and templates are hash-joined with the benchmark's windows.
Matches at the same relative offset form an *alignment*, which counts only if its slot bindings are consistent.
The implementation uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.shards import settle, sanitize_text
from rowtide.operators.skew import skew_join

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, money and proportion: names, which may take a plural s, then symbols.
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre pint quart gallon
    second minute hour day week month year cent dollar euro degree
""".split()
UNIT_SYMBOLS = """
    inch inches foot feet mm cm m km ft yd mi mg g kg oz lb lbs ml sec min hr hrs mph kph percent % $ € £ ¥
""".split()
_SINGULARS = {f"{name}s": name for name in [*UNIT_NAMES, "lb", "hr"]} | {
    "inches": "inch",
    "feet": "foot",
}

# English words that are often capitalised at the start of a sentence and should not be treated as names.
SENTENCE_STARTERS = """
    a about after all also an and any are as at because before both but by calculate can compute determine did do
    does during each every find for from given had has have he her here his how if in is it its last let many
    my next no not now of on or our she since so solve some suppose that the their then there these they this
    those to today was we were what when where which while who why will with write yesterday you your
""".split()

# Matches a number with its separators, a run of letters, or a unit symbol. Each Chinese or Japanese character is a word.
_WORD_PATTERN = (
    r"[a-zA-Z]++(?![^\x00-\x7f])|\p{N}++(?:[.,]\p{N}++)*+|[\u3040-\u9fff]"
    r"|[\p{L}\p{M}&&[^\u3040-\u9fff]]++|[%$€£¥]"
)

# Phrase-ending punctuation yields an empty token so that slots cannot span it: "Ann, Joe" is two names.
_TOKEN_PATTERN = rf"({_WORD_PATTERN})|[.,:;!?)\n]"

# The benchmark window index is broadcast only if its estimated size is within this limit.
BROADCAST_BYTES = 256 * 2**20
_BYTES_PER_WORD = 64


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_fixed: int = 4,
    min_words: int = 13,
    max_conflicts: int = 0,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Match documents (``doc_id``, ``text``) to the benchmark items (``item_id``, ``text``) they contain.

    A window spans ``window`` words and slots, or the whole item if it is shorter. An alignment needs ``min_fixed``
    non-slot words across all its windows and may have up to ``max_conflicts`` conflicts: one for each extra value
    bound to the same item value, and one for each extra item name mapped to the same document name. Names are compared
    by first word, so "Joe Lee" may reappear as "Joe", and units by singular form. A document contains an item if
    valid alignments cover at least ``min_words`` of the item's words, or all of them.

    Returns ``doc_id``, ``item_id``, ``item_words``, ``matched_words`` (item words that matched) and ``literal_words``
    (those that matched without slots). Null and empty texts never match, nor do items with fewer than ``min_fixed``
    words. Rows with the same id, including a null id, are aggregated together. Other columns are ignored.
    """
    min_fixed = max(min_fixed, 1)
    index = settle(_index_benchmark_windows(benchmark, window, min_fixed))
    estimated_bytes = F.sum(
        F.col("size") * _BYTES_PER_WORD
        + 2 * F.octet_length(F.array_join("item_values", ""))
    )
    window_sizes, index_bytes = index.agg(
        F.collect_set("size"), F.zeroifnull(estimated_bytes)
    ).first()

    tokenized = _tokenize_literal_and_template(
        docs.select("doc_id", sanitize_text().alias("text"))
    )
    windows = _explode_windows(
        tokenized, F.lit(sorted(window_sizes) or [window]), "doc_id"
    )
    if index_bytes <= broadcast_bytes:
        matches = windows.join(F.broadcast(index.drop("size")), "key")
    else:
        matches = skew_join(windows, index.drop("size"), ["key"], "inner")

    bindings = F.arrays_zip("symbols", "item_values", _lowercase_words("values"))
    # Guard against hash collisions. Spark would turn a plain equality into a second, much slower join key.
    symbols_match = F.col("symbols").between(
        F.col("item_symbols"), F.col("item_symbols")
    )
    matches = matches.filter(symbols_match).select(
        *["doc_id", "item_id", "item_words", "is_template", "covered", "fixed"],
        (F.col("start") - F.col("item_start")).alias("shift"),
        F.filter(bindings, lambda binding: _is_slot(binding["symbols"])).alias(
            "bindings"
        ),
    )
    pair_cols = ["doc_id", "item_id", "item_words"]
    alignments = matches.groupBy(*pair_cols, "is_template", "shift").agg(
        *[
            _array_union_agg(F.col(name)).alias(name)
            for name in ("covered", "fixed", "bindings")
        ]
    )
    candidates = alignments.filter(F.size("fixed") >= min_fixed).withColumn(
        "bindings", _singularize_units(F.col("bindings"))
    )
    consistent = candidates.filter(_count_conflicts(F.col("bindings")) <= max_conflicts)
    pairs = consistent.groupBy(*pair_cols).agg(
        F.size(_array_union_agg(F.col("covered"))).alias("matched_words"),
        F.size(_array_union_agg(F.when(~F.col("is_template"), F.col("covered")))).alias(
            "literal_words"
        ),
    )
    return pairs.filter(
        F.col("matched_words") >= F.least("item_words", F.lit(min_words))
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Summarize the results of :func:`find_leaks` for every row of ``docs``.

    Returns ``doc_id``, ``contaminated``, ``n_items``, the ``item_id`` with the most ``matched_words`` (the smallest
    on a tie, null for a clean document), and whether that item was ``reparameterised`` in any slot.
    """
    ranked_match = F.struct(
        (-F.col("matched_words")).alias("rank"),
        "item_id",
        (F.col("literal_words") < F.col("matched_words")).alias("reparameterised"),
    )
    leaks_by_doc = find_leaks(docs, benchmark, **options).groupBy(
        F.col("doc_id").alias("holder")
    )
    leak_summary = settle(
        leaks_by_doc.agg(
            F.count("*").alias("n_items"), F.min(ranked_match).alias("best")
        )
    )
    joined = docs.select("doc_id").join(
        leak_summary, F.col("doc_id").eqNullSafe(F.col("holder")), "left"
    )
    return joined.select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        F.zeroifnull(-F.col("best.rank")).alias("matched_words"),
        F.coalesce("best.reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows of ``docs`` matched by :func:`find_leaks`, leaving the rest unchanged."""
    contaminated_ids = settle(
        find_leaks(docs, benchmark, **options).select("doc_id").distinct()
    )
    return docs.join(
        contaminated_ids, docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]), "anti"
    )


def _index_benchmark_windows(
    benchmark: DataFrame, window: int, min_fixed: int
) -> DataFrame:
    """Index each item both as written and lowercased, since names cannot be detected in a lowercased copy.

    Each window lists its word positions in ``covered`` and its non-slot word positions in ``fixed``. Tokenizations
    with fewer than ``min_fixed`` non-slot words in total are skipped because they cannot produce a valid alignment.
    """
    items = benchmark.select(
        "item_id",
        F.explode(F.array(sanitize_text(), F.lower(sanitize_text()))).alias("text"),
    )
    tokenized = _tokenize_literal_and_template(items).withColumn(
        "item_words", F.size("words")
    )
    tokenized = tokenized.filter(
        F.size(F.filter("symbols", lambda symbol: ~_is_slot(symbol))) >= min_fixed
    )
    start_flags = F.transform(
        "tokens",
        lambda token, i: F.when(
            token != "", ~F.col("is_template") | _is_symbol_start(i)
        ),
    )
    boundaries = F.transform(
        F.array_append(F.array_compact(start_flags), True),
        lambda is_start, i: F.when(is_start, i + 1),
    )
    tokenized = tokenized.withColumn("borders", F.array_compact(boundaries))

    def get_word_positions(start: Column, size: Column | int) -> Column:
        return F.sequence(
            F.element_at("borders", start), F.element_at("borders", start + size) - 1
        )

    def normalize_value(value: Column, i: Column) -> Column:
        """Lowercase a value, expanding multi-word numbers so that "twenty-two" and "twenty-five" stay distinct."""
        words = F.transform(
            get_word_positions(i + 1, 1),
            lambda position: F.element_at("words", position),
        )
        return F.lower(
            F.when(
                F.get("symbols", i) == _hash_literal(NUMBER), F.array_join(words, " ")
            ).otherwise(value)
        )

    tokenized = tokenized.withColumn("values", F.transform("values", normalize_value))
    window_sizes = F.array(F.least(F.size("symbols"), F.lit(window)))
    windows = _explode_windows(
        tokenized, window_sizes, "item_id", "item_words", "borders"
    )
    fixed = F.filter(
        F.slice("borders", "start", "size"), lambda _, i: ~_is_slot(F.get("symbols", i))
    ).alias("fixed")
    item_cols = [
        F.col(name).alias(f"item_{name}") for name in ("start", "symbols", "values")
    ]
    covered = get_word_positions(F.col("start"), F.col("size")).alias("covered")
    return windows.select(
        "key", "size", "item_id", "item_words", covered, fixed, *item_cols
    ).distinct()


def _tokenize_literal_and_template(texts: DataFrame) -> DataFrame:
    """Tokenize each ``text`` into a literal row and a template row, with hashed ``symbols`` and their ``values``."""
    tokenized = texts.withColumn(
        "tokens", F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 1)
    )
    tokenized = tokenized.withColumn(
        "hashes", F.transform("tokens", lambda token: F.xxhash64(F.lower(token)))
    )
    tokenized = tokenized.withColumn(
        "typed", F.zip_with("tokens", "hashes", _to_template_symbol)
    )
    tokenized = tokenized.withColumns(
        {
            "literal": F.array_remove("hashes", _hash_literal("")),
            "words": F.array_remove("tokens", ""),
            "template": F.array_remove(
                F.filter("typed", lambda _, i: _is_symbol_start(i)), _hash_literal("")
            ),
            "first_words": F.array_remove(
                F.filter("tokens", lambda _, i: _is_symbol_start(i)), ""
            ),
        }
    )
    return tokenized.withColumn(
        "is_template", F.explode(F.lit([False, True]))
    ).withColumns(
        {
            "symbols": F.when(F.col("is_template"), F.col("template")).otherwise(
                F.col("literal")
            ),
            "values": F.when(F.col("is_template"), F.col("first_words")).otherwise(
                F.col("words")
            ),
        }
    )


def _is_symbol_start(index: Column) -> Column:
    """Return whether the token at ``index`` starts a new symbol rather than continuing the previous slot."""
    symbol = F.get("typed", index)
    return ~(symbol.eqNullSafe(F.get("typed", index - 1)) & _is_slot(symbol))


def _explode_windows(
    tokenized: DataFrame, sizes: Column, *passthrough_cols: str
) -> DataFrame:
    """Return one row per sliding window of each size in ``sizes``, with its ``key``, ``symbols`` and ``values``."""
    with_size = tokenized.withColumn("size", F.explode(sizes))
    last_start = F.size("symbols") - F.col("size") + 1
    with_start = with_size.withColumn(
        "start", F.explode(F.when(last_start >= 1, F.sequence(F.lit(1), last_start)))
    )
    symbols, values = (F.slice(name, "start", "size") for name in ("symbols", "values"))
    return with_start.select(
        *[*passthrough_cols, "is_template", "start", "size"],
        F.xxhash64(symbols).alias("key"),
        symbols.alias("symbols"),
        values.alias("values"),
    )


def _to_template_symbol(word: Column, literal: Column) -> Column:
    """Map a word to its template symbol. A name must be capitalised but not all uppercase."""
    units = [*UNIT_NAMES, *[f"{name}s" for name in UNIT_NAMES], *UNIT_SYMBOLS]
    is_number = word.between("0", ":") | _matches_any_word(literal, NUMBER_WORDS)
    is_capitalised = ~word.between("a", "{") & word.rlike(r"^\p{Lu}\p{M}*\p{Ll}")
    slot = F.when(is_number, _hash_literal(NUMBER)).when(
        _matches_any_word(literal, units), _hash_literal(UNIT)
    )
    return slot.when(
        is_capitalised & ~_matches_any_word(literal, SENTENCE_STARTERS),
        _hash_literal(NAME),
    ).otherwise(literal)


def _hash_literal(word: str) -> Column:
    return F.expr(f"xxhash64('{word}')")


def _matches_any_word(symbol: Column, words: Iterable[str]) -> Column:
    return symbol.isin(*map(_hash_literal, words))


def _is_slot(symbol: Column) -> Column:
    return _matches_any_word(symbol, [NUMBER, NAME, UNIT])


def _lowercase_words(col_name: str) -> Column:
    return F.transform(col_name, lambda word: F.lower(word)).alias(col_name)


def _array_union_agg(arrays: Column) -> Column:
    """Aggregate arrays into their union. Each group here has at most one distinct array per item word."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _singularize_units(bindings: Column) -> Column:
    """Singularize units and deduplicate the bindings, so that "1 dollar" and "2 dollars" don't conflict."""
    singulars = F.map_from_arrays(
        F.lit(list(_SINGULARS)), F.lit(list(_SINGULARS.values()))
    )

    def singularize(binding: Column) -> Column:
        fields = {field: binding[field] for field in ("item_values", "values")}
        words = [
            F.coalesce(F.try_element_at(singulars, word), word).alias(field)
            for field, word in fields.items()
        ]
        return F.struct(binding["symbols"].alias("symbols"), *words)

    return F.array_distinct(F.transform(bindings, singularize))


def _count_conflicts(bindings: Column) -> Column:
    def count_duplicates(array: Column, key: Callable[[Column], Column]) -> Column:
        return F.size(array) - F.size(F.array_distinct(F.transform(array, key)))

    name_bindings = F.filter(bindings, lambda b: b["symbols"] == _hash_literal(NAME))
    return count_duplicates(bindings, lambda b: b["item_values"]) + count_duplicates(
        name_bindings, lambda b: b["values"]
    )
