"""Data-quality rules for measurement and event rows.

Each rule set yields the first failing reason of a row as a column
expression, so one scan splits a table into clean rows and a quarantine of
failing rows with their reasons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statframe.functions.columns import is_present
from statframe.operators.describe import q

# The three species labels of the measurement table, spelled exactly.
SPECIES_LABELS = ["Velloria-alba", "Velloria-rubra", "Velloria-caerulea"]

# The three event kinds of the event log, spelled exactly.
EVENT_KINDS = ["view", "addtocart", "transaction"]


def canonical_label(col: Column, labels: Sequence[str]) -> Column:
    """The label a stored spelling stands for, or NULL when it matches none.

    Leading and trailing white space (tabs included) is dropped and inner runs
    of blanks and hyphens become one hyphen; the result is then compared
    with each label under Spark's accent- and case-insensitive Unicode
    collation, so 'VELLORIA ALBA', 'velloria-albá ' and 'Velloria-cærulea'
    find their labels. Free text finds none.
    """
    tidy = F.regexp_replace(F.regexp_replace(col, r"^\s+|\s+$", ""), r"[\s\-]+", "-")
    folded = F.collate(tidy, "UNICODE_CI_AI")
    expr = None
    for label in labels:
        cond = folded == F.lit(label)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def canonical_kind(col: Column, kinds: Sequence[str]) -> Column:
    """The event kind a stored spelling stands for, or NULL when it matches none.

    White space, underscores and hyphens are dropped and case is folded, so
    ' VIEW', 'AddToCart' and 'add_to_cart' find their kinds; a plural
    ('Views') also counts as its kind.
    """
    folded = F.lower(F.regexp_replace(col, r"[\s_\-]+", ""))
    expr = None
    for kind in kinds:
        key = kind.lower()
        cond = (folded == F.lit(key)) | (folded == F.lit(key + "s"))
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr


def first_reason(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition is true, else NULL."""
    expr = None
    for name, failing in rules:
        expr = F.when(failing, F.lit(name)) if expr is None else expr.when(failing, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def measurement_rules(measures: Sequence[str], label: str, labels: Sequence[str] = SPECIES_LABELS):
    """missing_value, bad_value (zero or negative), bad_label, in that order.

    Oversized values pass: no upper limit is fixed.
    """
    missing = F.lit(False)
    bad = F.lit(False)
    for m in measures:
        missing = missing | ~is_present(q(m))
        bad = bad | (q(m) <= 0)
    bad_label = q(label).isNull() | ~q(label).isin(*labels)
    return [("missing_value", missing), ("bad_value", bad), ("bad_label", bad_label)]


def event_rules(
    time_col: str = "timestamp",
    event_col: str = "event",
    item_col: str = "itemid",
    order_col: str = "transactionid",
    start_ms: int = 1772409600000,
    end_ms: int = 1782777600000,
    kinds: Sequence[str] = EVENT_KINDS,
):
    """bad_time, bad_event, missing_item, missing_transaction, in that order.

    The default time window is [2026-03-02 00:00, 2026-06-30 00:00) UTC in
    epoch milliseconds; rows carrying epoch seconds fall outside it.
    """
    t = q(time_col)
    bad_time = t.isNull() | (t < F.lit(start_ms)) | (t >= F.lit(end_ms))
    bad_event = q(event_col).isNull() | ~q(event_col).isin(*kinds)
    missing_item = q(item_col).isNull()
    missing_order = (q(event_col) == F.lit("transaction")) & q(order_col).isNull()
    return [
        ("bad_time", bad_time),
        ("bad_event", bad_event),
        ("missing_item", missing_item),
        ("missing_transaction", missing_order),
    ]


def with_reason(df: DataFrame, rules) -> DataFrame:
    """Every row plus ``reason``, NULL for rows that pass all rules."""
    return df.withColumn("reason", first_reason(rules))


def quarantine(df: DataFrame, rules) -> DataFrame:
    """The failing rows only, each with its first failing reason."""
    return with_reason(df, rules).where(F.col("reason").isNotNull())


def write_clean_and_quarantine(df: DataFrame, rules, clean_path: str, quarantine_path: str) -> tuple[str, str]:
    """Write passing rows and failing rows (with reason) as two Parquet tables.

    The rules are deterministic, so each table is written by its own scan of
    the source rather than by materialising the tagged rows first: reading
    twice is cheaper than writing the whole table an extra time, and a lost
    executor only re-runs its own scan tasks.
    """
    tagged = with_reason(df, rules)
    tagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    return clean_path, quarantine_path
