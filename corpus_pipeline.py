"""From raw documents to packed training sequences.

`run(spark, folder)` applies the stages to `<folder>/documents.parquet`, each
to all that the one before it kept. Every stage is written as Parquet to the
shared folder and read back, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medtrail.llm.leaks import without_leaks
from medtrail.llm.near_copies import keep_one_of_each_group
from medtrail.llm.packing import pack_with_neighbours
from medtrail.llm.passages import remove_repeated_passages, with_text
from medtrail.llm.queries import TOXIC_SCORE
from medtrail.llm.toxicity import toxicity_scores, train_toxicity_model
from medtrail.sources.tables import new_run_dir, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that a classifier, trained on `labels`, does not find toxic."""
    model = train_toxicity_model(docs, read_table(spark, folder, "labels"))
    return toxicity_scores(docs, model).where(F.col("score") < TOXIC_SCORE).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each_group(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier one has."""
    cut = with_text(remove_repeated_passages(docs), docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no item of `benchmark`."""
    return without_leaks(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents in sequences of 4096 token ids."""
    return pack_with_neighbours(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2, length=4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed pieces of the documents of a data folder, through all stages."""
    docs, kept = read_table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{kept}/{name}")
        docs = spark.read.parquet(f"{kept}/{name}")
    return docs
