"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with all their columns; the last returns the packed sequences. ``run`` writes
every stage's result to the shared work folder and hands it to the next.

All stages take null and empty texts, repeated rows, missing or repeated ids,
extra columns of any name and empty tables. Each row is judged on its own number,
so what happens to one says nothing about another with the same id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import limit_batches, stored, table
from txrisk.llm.contamination import contaminated_passages
from txrisk.llm.packing import pack_documents
from txrisk.llm.personal_data import personal_data, redacted
from txrisk.llm.quality import quality_scores, train_quality
from txrisk.llm.queries import KEPT_QUALITY, SEQUENCE_TOKENS, in_fold
from txrisk.llm.simhash import near_duplicates
from txrisk.llm.tokens import WORD_TOKENIZER, tokenizer_path


def whole_rows(docs: DataFrame) -> DataFrame:
    """Rows as one column beside text, so that no column name can clash with a result's."""
    return docs.select(F.struct("*").alias("document"), "text")


def numbered(docs: DataFrame) -> DataFrame:
    """Rows as one column beside a stored number of their own, since ids may be missing or repeated."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered")


def without(rows: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """The documents of numbered rows whose number is not in ``dropped``."""
    return rows.join(stored(dropped.select("row").distinct(), name), "row", "left_anti").select("document.*")


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The rows whose text is scored as good. Null and empty texts share one score, that of no evidence."""
    limit_batches(spark)
    weights = train_quality(docs, table(spark, data_dir, "labels"), ~in_fold(5))
    scored = quality_scores(whole_rows(docs), weights, keep="document")
    return scored.where(F.col("score") >= KEPT_QUALITY).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The row with the smallest doc_id of each group; one without an id only if no other has one.

    Texts without words, null ones included, are near-duplicates of each other.
    """
    limit_batches(spark)
    rows = numbered(docs)
    doc_id = F.col("document.doc_id")
    order = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), "row")
    groups = near_duplicates(rows.select(order.alias("doc_id"), F.col("document.text").alias("text")))
    return without(rows, groups.where("doc_id.row <> component_id.row").select("doc_id.row"), "duplicates")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The rows whose text repeats no benchmark item. Null and empty texts stay."""
    limit_batches(spark)
    rows = numbered(docs)
    found = contaminated_passages(rows.select(F.col("row").alias("doc_id"), F.col("document.text").alias("text")),
                                  table(spark, data_dir, "benchmark"))
    return without(rows, found.select(F.col("doc_id").alias("row")), "contaminated")


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All rows, with personal data in their text replaced by its kind; ``n_chars``, if any, follows the text."""
    limit_batches(spark)
    found = personal_data(whole_rows(docs), keep="document").withColumn("text", F.col("document.text"))
    clean = found.withColumn("clean", redacted("text", "spans"))
    changed = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.size("spans") == 0, F.col("document.n_chars")).otherwise(
            F.length("clean").cast(docs.schema["n_chars"].dataType))
    return clean.select(*(changed.get(name, F.col(f"document.`{name}`")).alias(name) for name in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all texts and their places in the sequences. A null text counts as empty and has its end token."""
    limit_batches(spark)
    return pack_documents(docs, SEQUENCE_TOKENS, tokenizer_path(WORD_TOKENIZER))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"after-{name.replace(' ', '-')}")
    return docs
