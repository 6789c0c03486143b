"""Cleans a corpus of documents and packs it into training sequences.

``STAGES`` names the steps in order.  Each takes the documents its predecessor
kept and returns them with their columns; the last returns the packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.llm.decontamination import find_benchmark_items
from imageframe.llm.near_duplicates import near_duplicates
from imageframe.llm.packing import pack_documents
from imageframe.llm.secrets import redact_secrets, train_tagger
from imageframe.llm.storage import sized, store
from imageframe.llm.toxicity import THRESHOLD, toxicity, train_toxicity
from imageframe.session import read_table, ship_package


#: Rows without an id get one from here on while a stage compares them; ids are smaller.
FIRST_OWN_ID = 1 << 62


def _with_own_ids(docs: DataFrame) -> DataFrame:
    """Give every row without an id one of its own."""
    if docs.where("doc_id IS NULL").isEmpty():
        return docs
    own = F.monotonically_increasing_id() + FIRST_OWN_ID
    return store(docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), own)), "documents-with-ids")


def _without_own_ids(docs: DataFrame, like: DataFrame) -> DataFrame:
    """Take the ids of :func:`_with_own_ids` away again."""
    known = F.when(F.col("doc_id") < FIRST_OWN_ID, F.col("doc_id"))
    return docs.select(*[known.cast(like.schema["doc_id"].dataType).alias(c) if c == "doc_id" else F.col(f"`{c}`") for c in like.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity(F.col("text"), model) < THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Of rows that share an id one is kept; rows without an id are compared as
    documents of their own.  Null and empty texts are near nothing.
    """
    given, docs = docs, _with_own_ids(docs)
    ids = store(near_duplicates(docs).groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("rows")), "near-duplicates")
    kept = docs.join(sized(ids.where("NOT kept").select("doc_id")), "doc_id", "left_anti")
    repeated = ids.where("kept AND rows > 1").select("doc_id")
    if repeated.isEmpty():
        return _without_own_ids(kept, given)
    once = kept.join(sized(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    kept = kept.join(sized(repeated), "doc_id", "left_anti").select(docs.columns).union(once.select(docs.columns))
    return _without_own_ids(kept, given)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items; all rows of an id go if one does."""
    given, docs = docs, _with_own_ids(docs)
    found = store(find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "contaminated")
    return _without_own_ids(docs.join(sized(found), "doc_id", "left_anti"), given)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts, and count the characters anew."""
    ship_package(spark)
    clean = docs.withColumn("text", redact_secrets(F.col("text"), train_tagger(docs)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place what is left in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
