"""From raw documents to packed training sequences.

Each stage takes all that the one before it kept, and is written to the shared
work folder, so that a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetmart.llm.batches import stage
from budgetmart.llm.decontamination import drop_contaminated
from budgetmart.llm.language import UNKNOWN, identify_languages, learn_languages
from budgetmart.llm.near_duplicates import drop_near_duplicates
from budgetmart.llm.packing import pack_pieces, token_pieces
from budgetmart.llm.repeats import remove_repeats, valid_text
from budgetmart.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one or more of the languages that the labelled documents teach; texts without letters go."""
    found = identify_languages(docs, *learn_languages(docs.select("text", "lang")))
    return found.where(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that stand earlier; those of which nothing is left go."""
    rest = remove_repeats(docs).withColumn("text", valid_text(F.col("kept")))
    return (rest.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token pieces, placed in sequences."""
    return pack_pieces(token_pieces(docs))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
