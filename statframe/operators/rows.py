"""Row-level operations: projection, filtering, repeatable splits and samples, previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.functions.columns import keyed_below, row_fraction
from statframe.operators.describe import q


def project(df: DataFrame, columns: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Keep only the named columns, renamed when given as ``{new: old}``."""
    if isinstance(columns, Mapping):
        return df.select(*[q(old).alias(new) for new, old in columns.items()])
    return df.select(*[q(c) for c in columns])


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; NULL never matches.

    Written as a plain predicate so it reaches the Parquet scan.
    """
    return df.where(q(column) == F.lit(value))


def keyed_split(df: DataFrame, key: str, fraction: float = 0.8, seed: int = 42, name: str = "split") -> DataFrame:
    """Every row plus ``split`` = 'train' or 'test', decided by a hash of key and seed.

    A key's side depends only on the key and the seed, never on
    partitioning, order or other rows, so rows sharing a key share a side
    and the split is the same on every run and every cluster.
    """
    side = F.when(keyed_below(q(key), seed, fraction), F.lit("train")).otherwise(F.lit("test"))
    return df.withColumn(name, side)


def keyed_sample(df: DataFrame, key: str, fraction: float, seed: int = 24) -> DataFrame:
    """Rows whose key hashes below ``fraction``: a repeatable sample of about that share.

    ``fraction`` 1 keeps every row.
    """
    if fraction >= 1:
        return df
    return df.where(keyed_below(q(key), seed, fraction))


def row_split(df: DataFrame, cols: Sequence[str], fraction: float = 0.8, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Random train/test split of a table without a key, from a hash of whole rows.

    Unlike ``randomSplit`` it does not depend on partitioning, and exact
    copies of a row always land on the same side.
    """
    u = row_fraction(list(cols), seed)
    return df.where(u < F.lit(fraction)), df.where(u >= F.lit(fraction))


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a repeatable page), or any ``n`` rows.

    Spark plans an ordered limit as a per-partition top-n followed by a
    merge of those few rows, never a full sort.
    """
    if order_by:
        return df.orderBy(*[q(c).asc_nulls_first() for c in order_by]).limit(n)
    return df.limit(n)
