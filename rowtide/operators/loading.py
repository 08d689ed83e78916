"""Load submitted rows into the source tables, enforcing the database's types and constraints."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.model import ORDER_FOREIGN_KEYS, ROW_SCHEMAS
from rowtide.operators.constraints import filter_non_conflicting_rows
from rowtide.operators.sequences import Sequences, count_before
from rowtide.operators.shapes import (
    empty_table,
    conform_to_schema,
    union_with_label,
    union_all,
)
from rowtide.operators.skew import skew_join
from rowtide.sources.folders import materialize

INSERTED = "inserted"


@dataclass(frozen=True)
class ColumnType:
    """Conversion from the raw text in ``source`` to the typed column ``name``. Invalid values convert to null."""

    name: str
    source: str
    convert: Callable[[Column], Column]


def varchar(name: str, max_length: int) -> ColumnType:
    """Define a string column of at most ``max_length`` code points."""
    return ColumnType(
        name, name, lambda text: F.when(F.char_length(text) <= max_length, text)
    )


def integer(name: str, source: str) -> ColumnType:
    """Define a 32-bit integer column parsed from ASCII digits, with an optional sign and surrounding spaces."""
    return ColumnType(
        name,
        source,
        lambda text: F.when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text).try_cast("int"),
    )


def decimal(name: str, source: str, precision: int, scale: int) -> ColumnType:
    """Define a decimal column parsed from ASCII digits with an optional sign and point. Ties round away from zero."""
    pattern = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++) *\z"
    target_type = f"decimal({precision},{scale})"
    return ColumnType(
        name,
        source,
        lambda text: F.when(text.rlike(pattern), text).try_cast(target_type),
    )


@dataclass(frozen=True)
class TableRules:
    """A table's column types, its unique column and the parent table of each foreign key."""

    types: Sequence[ColumnType]
    unique: str | None = None
    parents: Mapping[str, str] = field(default_factory=dict)


NAME = varchar("name", 100)
EMAIL = varchar("email", 100)
PRICE = decimal("price", "price_text", 10, 2)
QUANTITY = integer("quantity", "quantity_text")

# The shop's tables in dependency order, parents first.
SHOP_RULES = {
    "customers": TableRules([NAME, EMAIL], unique="email"),
    "products": TableRules([NAME, PRICE]),
    "orders": TableRules([QUANTITY], parents=ORDER_FOREIGN_KEYS),
}


def conform_types(df: DataFrame, types: Sequence[ColumnType]) -> DataFrame:
    """Add the typed columns and ``violations``, a comma-separated list of the columns that failed conversion.

    Nulls are always valid, and the raw text columns are left unchanged.
    """
    converted = {column.name: column.convert(F.col(column.source)) for column in types}
    violations = [
        F.when(
            F.isnotnull(column.source) & converted[column.name].isNull(), column.name
        )
        for column in types
    ]
    new_columns = {
        column.name: converted[column.name]
        for column in types
        if column.name != column.source
    }
    return df.withColumns({**new_columns, "violations": F.concat_ws(",", *violations)})


def is_valid_row() -> Column:
    """Return whether a conformed row has no violations."""
    return F.col("violations") == ""


@dataclass(frozen=True)
class LoadResult:
    """The tables after a load, and every submitted row with its ``outcome`` and ``new_id``."""

    tables: dict[str, DataFrame]
    outcomes: DataFrame

    def refused(self) -> DataFrame:
        """Return the rejected rows as submitted, with the rejection reason in ``outcome``."""
        return self.outcomes.filter(F.col("outcome") != INSERTED).drop("new_id")


def load_pending(pending: DataFrame, stored: Mapping[str, DataFrame]) -> LoadResult:
    """Insert pending rows with the same result as row-by-row database inserts in ``seq`` order, parents first.

    A table missing from ``stored`` starts empty. A parent's new ids are contiguous, so foreign key checks only
    need their count. This lets all tables be validated together and then assigned ids together.
    """
    spark = pending.sparkSession
    table_name = F.col("table_name")
    targets = {
        table: stored.get(table, empty_table(spark, ROW_SCHEMAS[table]))
        for table in SHOP_RULES
    }
    max_ids = defaultdict(
        int,
        union_with_label(targets, "table_name").groupBy(table_name).max("id").collect(),
    )
    unknown_table_rows = pending.filter(~table_name.isin(*SHOP_RULES)).withColumn(
        "refusal", F.lit("unknown_table")
    )
    known_table_rows = [
        _validate_rows(pending.filter(table_name == table), table, targets)
        for table in SHOP_RULES
    ]
    validated = materialize(union_all([unknown_table_rows, *known_table_rows]))

    reject_reason = F.col("refusal")
    insert_counts = defaultdict(
        int,
        validated.filter(reject_reason.isNull()).groupBy(table_name).count().collect(),
    )
    for rules in SHOP_RULES.values():
        for column, parent in rules.parents.items():
            has_new_parent = F.col(f"unstored_{column}").between(
                max_ids[parent] + 1, max_ids[parent] + insert_counts[parent]
            )
            reject_reason = F.coalesce(reject_reason, F.when(~has_new_parent, "orphan"))
    output_cols = [
        name
        for name in validated.columns
        if name != "refusal" and not name.startswith("unstored_")
    ]
    outcomes = _assign_ids(
        validated.select(
            *output_cols, F.coalesce(reject_reason, F.lit(INSERTED)).alias("outcome")
        ),
        max_ids,
    )

    inserted = outcomes.filter(F.col("outcome") == INSERTED).withColumnRenamed(
        "new_id", "id"
    )
    tables = {
        table: target.unionByName(
            conform_to_schema(inserted.filter(table_name == table), target.schema)
        )
        for table, target in targets.items()
    }
    return LoadResult(tables, outcomes)


def _validate_rows(
    df: DataFrame, table: str, stored: Mapping[str, DataFrame]
) -> DataFrame:
    """Cast and validate rows. Adds the rejection reason as ``refusal`` and unmatched foreign keys as ``unstored_*``."""
    rules = SHOP_RULES[table]
    typed = flagged = conform_types(df, rules.types)
    reject_reason = F.when(~is_valid_row(), "bad_value")
    unmatched_keys = []
    if rules.unique:
        non_conflicting = filter_non_conflicting_rows(
            stored[table],
            typed.filter(is_valid_row()).select("seq", rules.unique),
            [rules.unique],
            "seq",
        )
        flagged = flagged.join(
            non_conflicting.select("seq", F.lit(True).alias("is_absent")), "seq", "left"
        )
        reject_reason = reject_reason.when(
            F.isnull("is_absent"), f"duplicate_{rules.unique}"
        )
    for column, parent in rules.parents.items():
        parent_ids = stored[parent].select(
            F.col("id").alias(column), F.lit(True).alias(f"has_{column}")
        )
        flagged = skew_join(flagged, parent_ids, [column], measure_on=df)
        unmatched_keys.append(
            F.when(F.isnull(f"has_{column}"), F.col(column)).alias(f"unstored_{column}")
        )
    return flagged.select(
        *typed.columns, reject_reason.alias("refusal"), *unmatched_keys
    )


def _assign_ids(outcomes: DataFrame, max_ids: Mapping[str, int]) -> DataFrame:
    """Assign a ``new_id`` to each inserted row. The result is materialized so that every table sees the same ids."""
    is_inserted = F.col("outcome") == INSERTED
    numbered = Sequences(outcomes, ["table_name"], ["seq"]).annotate(
        outcomes, earlier=count_before(is_inserted)
    )
    max_id = F.coalesce(
        *[F.when(F.col("table_name") == table, max_ids[table]) for table in SHOP_RULES]
    )
    new_id = F.when(is_inserted, F.col("earlier") + 1 + max_id)
    return materialize(numbered.select(*outcomes.columns, new_id.alias("new_id")))
