"""Prepare a corpus for training: drop toxic texts and copies, cut repeats, pack what is left.

Every stage takes (spark, docs, data_dir), where ``docs`` is all that the stage before it kept, and
returns the documents it keeps in the columns it was given; the last returns packed pieces.
``run`` writes each stage's result to the shared checkpoint folder and reads it for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.llm import exact, jobs, simhash, substrings, toxicity
from roastery.llm.common import stored
from roastery.session import table_path


def _with_row(docs: DataFrame) -> DataFrame:
    """Id and text beside the whole row, so that no column of the documents can clash with a result."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the limit."""
    model = jobs.toxicity_model(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return toxicity.score(_with_row(docs), model, carry=("row",)).where(F.col("score") < jobs.TOXIC_FROM).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts; a row that is repeated whole stays once."""
    kept = exact.exact_copies(docs).where("kept").select(F.struct("id", "text_sha256").alias("key")).distinct()
    digest = F.sha2(exact.squeezed(F.col("text")), 256).alias("text_sha256")
    key = F.struct(F.col("doc_id").cast("long").alias("id"), digest).alias("key")
    # Texts are shuffled once for both steps, as they share the key; repeated rows are combined before that.
    return _with_row(docs).select(key, "row").dropDuplicates(["key"]).join(kept, "key", "left_semi").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate component; rows that share an id stay or go together."""
    found = simhash.near_duplicates(docs, shingle_words=3, max_distance=2)
    kept = found.where(F.col("id").eqNullSafe(F.col("component_id"))).select(F.col("id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents without passages of over 50 words, or of 400 bytes, that are found elsewhere; n_chars follows the text."""
    others = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))
    cut = substrings.remove_repeats(others, n_bytes=400, n_words=50, carry=("row",), as_text=True)
    columns = {c: F.col("row")[c] for c in docs.columns if c != "text"} | {"text": F.col("kept")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_removed") > 0, F.length("kept")).otherwise(columns["n_chars"]).cast("long")
    return cut.select(*[columns[c].alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in sequences of up to 4096."""
    return jobs.pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
