"""The operators applied to the tables of a data folder.

Each function takes (spark, folder) and reads `<folder>/<table>.parquet`.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import new_run_dir, read_table
from .collocations import collocations
from .languages import predict_languages, train_language_model
from .leaks import benchmark_leaks
from .manifest import manifest, root_from, row_hash
from .near_copies import near_copy_groups
from .packing import pack_with_neighbours
from .passages import remove_repeated_passages
from .quality import judged
from .sharding import contiguous_shards
from .token_files import read_token_files, write_token_files
from .toxicity import toxicity_scores, train_toxicity_model
from .vectors import near_vector_groups


#: Documents with this score or more count as toxic.
TOXIC_SCORE = 0.7


def balanced_document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight contiguous shards of nearly equal bytes."""
    docs = read_table(spark, folder, "documents")
    return contiguous_shards(docs, shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    docs = read_table(spark, folder, "documents")
    return near_copy_groups(docs, shingle_words=4, max_distance=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once the passages of earlier documents
    are removed: word counts, and a checksum of the words that stay."""
    docs = read_table(spark, folder, "documents")
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return remove_repeated_passages(docs).select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        "n_removed",
        F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"),
    )


def benchmark_items_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its links and its group of near duplicates."""
    return near_vector_groups(read_table(spark, folder, "embeddings"), threshold=0.95)


def _word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back by key."""
    docs = read_table(spark, folder, "documents")
    files = new_run_dir(spark, "tokens")
    write_token_files(docs, files, _word_tokenizer(), end_id=1, id_bytes=2)
    return read_token_files(spark, files, docs).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 ids."""
    docs = read_table(spark, folder, "documents")
    return pack_with_neighbours(docs, _word_tokenizer(), end_id=2, length=4096).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _held_out(doc_id: Column) -> Column:
    """A third of the documents that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model trained on two thirds of them."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.where(~_held_out(F.col("doc_id"))))
    return predict_languages(docs, model).select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, by a model trained on two thirds
    of them."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    learned = ~_held_out(F.col("doc_id"))
    model = train_toxicity_model(docs.where(learned), labels.where(learned))
    return toxicity_scores(docs, model).select(
        F.col("row.doc_id").alias("doc_id"),
        _held_out(F.col("row.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether its quality lets it stay."""
    return judged(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Hash, proof and root of every document. In a third of the documents the
    text is then lower-cased, and every proof is tried on what is there now."""
    docs = read_table(spark, folder, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    rows = docs.select("doc_id", "lang", row_hash(*fields, F.col("text")).alias("row_hash"), F.when(changed, row_hash(*fields, lowered)).alias("found"))
    proved = manifest(rows, group="lang", order="doc_id")
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    folded = root_from(F.coalesce("found", "row_hash"), F.col("proof"))
    return proved.select(
        "doc_id", F.col("row_hash").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language."""
    return collocations(read_table(spark, folder, "documents"))
