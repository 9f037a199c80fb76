"""From raw documents to training sequences, in five stages.

Each stage takes all documents that the one before kept. Its result is written
as Parquet and reread, so a lost executor costs at most the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.llm import decontamination, language, near_duplicates, packing, personal_data
from statframe.llm.storage import Workspace
from statframe.sources.tables import read_table

NEAR_PERCENT = 80
"""Documents that share this part of their word shingles are near duplicates."""


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the language found in the text; texts without one are dropped.

    Where no document has a language to learn from, all texts with a letter stay as they are.
    """
    parser = language.learn(docs)
    if parser is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, parser).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates, one with the smallest id.

    Rows are numbered and stored first, since several may have the same id.
    """
    rows = Workspace(spark, "numbered-documents").keep(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = near_duplicates.near_duplicates(rows, "_row", percent=NEAR_PERCENT).select("_row", "component_id")
    first = (groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id")
             .agg(F.min(F.struct("doc_id", "_row")).alias("first")).select("first._row"))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    marked = decontamination.mark_passages(docs, read_table(spark, folder, "benchmark"))
    return marked.where(F.size("hits") == 0).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    masked = personal_data.mask_personal_data(docs, personal_data.learn(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the texts and place them in training sequences."""
    return packing.packed_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    work = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = work.keep(stage(spark, docs, folder))
    return docs
