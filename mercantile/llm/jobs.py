"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns one row per result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercantile.llm import centroids, chat_views, credentials, decontamination, language_id, repeated_spans, sequence_packing, shingle_join, target_quality, token_counts, token_files, toxicity
from mercantile.sources.tables import checkpoint_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder that does not exist yet, where all executors write and read."""
    return f"{checkpoint_dir(spark) or spark.conf.get('spark.sql.warehouse.dir')}/{name}-{uuid.uuid4().hex}"


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4096 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_counts.count_tokens(docs, _tokenizer("piece_bpe_32k.model")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list, from the files, where each lies and its ids' checksum."""
    path = new_folder(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", decontamination.find_passages(docs, _table(spark, folder, "benchmark")).alias("f"))
    return found.select(
        "doc_id", "f.n_words", "f.n_hit", F.size("f.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("f.items", ","), 256).alias("items_sha256"),
        decontamination.contaminated(F.col("f.n_hit"), F.col("f.n_words")).alias("contaminated"),
    )


def _remainder(key: str, of: int) -> Column:
    """CRC-32 of a key's text, modulo ``of``; a missing key counts as 1."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % of, F.lit(1))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of those that name one."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", (_remainder("doc_id", 5) == 0).alias("held_out"))
    model = language_id.learn_languages(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language_id.identify(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def conversation_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the point of view of each participant, rendered for training."""
    return chat_views.speaker_views(_table(spark, folder, "conversations"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it reads like those labelled good."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    trusted = _table(spark, folder, "labels").where("quality = 1")
    return target_quality.judge(docs, target_quality.slot_weights(docs, trusted))


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts by pattern, a digest of their places, all spans
    with those added by ownership, and how many of the patterns' finds are widely copied examples."""
    found = credentials.find_credentials(_table(spark, folder, "documents"))
    count = lambda rank: F.size(F.filter("found", lambda s: s["rank"] == rank)).cast("bigint")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(credentials.span_list(F.col("found")), 256).alias("base_sha256"),
        credentials.span_list(F.concat("found", "live")).alias("spans"), F.size("copied").cast("bigint").alias("n_copied"),
    )


#: Score from which a document counts as toxic.
TOXIC = 0.7


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with score and held_out; rows that are held out teach nothing."""
    docs = docs.withColumn("held_out", _remainder("doc_id", 3) == 1)
    known = labels.where(_remainder("doc_id", 3) != 1)
    return toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, known))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, _table(spark, folder, "labels"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are copies or near copies of each other, named by their smallest id."""
    groups = shingle_join.near_copy_groups(_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def pack(docs: DataFrame) -> DataFrame:
    """Pieces of training sequences of 2048 tokens, with their ids."""
    return sequence_packing.pack_documents(docs, _tokenizer("byte_bpe_50k.tiktoken"), end_id=1)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with its ids' checksum."""
    pieces = pack(_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes or more that stood earlier in the corpus."""
    found = repeated_spans.remove_repeats(_table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of the embeddings after five rounds of k-means."""
    return centroids.cluster_report(_table(spark, folder, "embeddings"))
