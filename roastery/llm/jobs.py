"""The operators at work on the stored tables.

Each job takes the session and the folder of the tables and returns one row per document, vector,
piece or finding. Tokenizer files are read from ``tokenizer_dir``, by default the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.llm import (
    embeddings, exact, languages, licences, packing, search, segments, shards, simhash, substrings, token_files, toxicity,
)
from roastery.session import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1
N_SHARDS = 16
#: Texts that score as much or more count as toxic.
TOXIC_FROM = 0.3
SEGMENTATIONS = 3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Path of a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)
    return found.withColumnRenamed("id", "doc_id")


def exact_copy_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its copies stays."""
    return exact.exact_copies(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without strings of 400 bytes that are found elsewhere."""
    found = substrings.remove_repeats(_table(spark, data_dir, "documents"), n_bytes=400)
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.9 or more."""
    return embeddings.near_vectors(_table(spark, data_dir, "embeddings"), least=0.9).withColumnRenamed("id", "vec_id")


def sampled_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Three sampled segmentations of every document, for training on varied token boundaries, each decoded again."""
    docs = _table(spark, data_dir, "documents")
    return segments.sampled_segmentations(docs, tokenizer_file(PIECE_MODEL, tokenizer_dir), SEGMENTATIONS, ("doc_id",))


def token_file_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents, then read place, length and checksum back from the files."""
    path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    written = token_files.write_tokens(_table(spark, data_dir, "documents"), path, END_ID)
    return token_files.read_tokens(written).withColumnRenamed("id", "doc_id")


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are never learnt from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fit on the labelled documents that are not held out."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.fit_from(docs, known)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = _table(spark, data_dir, "documents")
    scored = toxicity.score(docs, toxicity_model(docs, _table(spark, data_dir, "labels")))
    return scored.select(
        F.col("id").alias("doc_id"),
        held_out(F.col("id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, in 16 shards of nearly equal bytes."""
    dealt = shards.byte_shards(_table(spark, data_dir, "documents"), N_SHARDS)
    return dealt.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licences.licence_notices(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every document, in pieces of up to 4096 tokens, in as few sequences as best-fit finds."""
    return pack_texts(_table(spark, data_dir, "documents"), tokenizer_dir)


def pack_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of the texts with their sequence and offset."""
    cut = packing.pieces(docs, tokenizer_file(WORD_TOKENIZER, tokenizer_dir), END_ID)
    return packing.pack(cut).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the known languages of those that are not held out."""
    docs = _table(spark, data_dir, "documents")
    profiles = languages.fit(docs.where(~held_out(F.col("doc_id"))))
    found = languages.identify(docs, profiles)
    return found.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "lang_pred", "score")


#: What ``documents_for_items`` returns, counted by plain joins.
DOCUMENTS_FOR_ITEMS_SQL = r"""
WITH held AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), lengths AS (
    SELECT doc_id, count(*) AS length FROM held GROUP BY doc_id
), totals AS (
    SELECT count(*) AS n_docs, CAST(sum(length) AS BIGINT) AS n_terms FROM lengths
), occurrences AS (
    SELECT doc_id, term, count(*) AS tf FROM held GROUP BY doc_id, term
), weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS weight
    FROM occurrences, totals GROUP BY term, n_docs
), asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), scored AS (
    SELECT item_id, doc_id, CAST(sum(weight * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * length * n_docs) // n_terms)))) AS BIGINT) AS score
    FROM asked JOIN occurrences USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 50
"""


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best, by the words they share."""
    found = search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=50)
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
