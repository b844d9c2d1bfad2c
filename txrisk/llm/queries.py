"""The corpus jobs: functions of a session and the folder that holds the tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import stored, table
from txrisk.llm.contamination import contaminated_passages
from txrisk.llm.language_model import text_scores
from txrisk.llm.languages import detected_languages, learn_languages
from txrisk.llm.lexical_search import ranked_documents
from txrisk.llm.neighbours import nearest_neighbours
from txrisk.llm.packing import pack_documents
from txrisk.llm.personal_data import KINDS, personal_data
from txrisk.llm.quality import quality_scores, train_quality
from txrisk.llm.sharding import balanced_shards
from txrisk.llm.simhash import near_duplicates
from txrisk.llm.token_counts import prefix_token_counts
from txrisk.llm.token_files import read_token_files, write_token_files
from txrisk.llm.tokens import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from txrisk.llm.vector_codes import vector_codes
from txrisk.session import fresh_path

KEPT_QUALITY = 0.3
CONTEXT_TOKENS = 1024
SEQUENCE_TOKENS = 4096


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    return balanced_shards(table(spark, data_dir, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near-duplicates it is in."""
    return near_duplicates(table(spark, data_dir, "documents"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to binary files and report them as read back."""
    folder = fresh_path(spark, "token-ids")
    files = write_token_files(table(spark, data_dir, "documents"), folder, tokenizer_path(WORD_TOKENIZER))
    return read_token_files(files, folder)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    counts = prefix_token_counts(table(spark, data_dir, "documents"), tokenizer_path(BYTE_TOKENIZER))
    tokens = F.coalesce(F.get("prefix_tokens", F.size("prefix_tokens") - 1), F.lit(0)).cast("long")
    return counts.select("doc_id", "n_bytes", tokens.alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the item and the extent of the overlap."""
    return contaminated_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), SEQUENCE_TOKENS, tokenizer_path(WORD_TOKENIZER))


def in_fold(folds: int, fold: int = 0) -> Column:
    """Whether a document belongs to the held-out fold of several; a null id never does."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fifth."""
    docs = table(spark, data_dir, "documents")
    weights = train_quality(docs, table(spark, data_dir, "labels"), ~in_fold(5))
    return quality_scores(docs, weights).select(
        "doc_id", in_fold(5).alias("held_out"), "score", (F.col("score") >= KEPT_QUALITY).cast("int").alias("predicted"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors by cosine of every fiftieth vector, among all others."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the rules' spans, and all spans."""
    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("rule_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return personal_data(table(spark, data_dir, "documents")).select(
        "doc_id", *map(count, KINDS), F.sha2(listed("rule_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learned from those outside the held-out tenth."""
    return text_scores(table(spark, data_dir, "documents"), in_fold(10))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector as eight codebook entries, with the errors of the vector and of its label."""
    coded, books = vector_codes(table(spark, data_dir, "embeddings"), ["vec_id", "label"])
    coded = stored(coded, "vector-codes")
    label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    docs = table(spark, data_dir, "documents")
    return detected_languages(docs, learn_languages(docs, ~in_fold(3, 1)), ["doc_id"]).select(
        "doc_id", in_fold(3, 1).alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item."""
    return ranked_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
