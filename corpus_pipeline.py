"""From raw documents to packed training sequences.

STAGES lists the steps in order. Each takes (spark, docs, tables_dir), where docs are
the documents that the step before has kept, and its result is written as Parquet and
read again for the next. All but the last return the columns of documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import classifier, lines, mixing, packing, queries, simhash
from farelens.llm.common import checkpointed, documents
from farelens.streaming.workspace import new_run_dir


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the documents that a trained classifier rejects."""
    stats = checkpointed(classifier.document_statistics(docs))
    model = queries.quality_model(stats, spark, tables_dir)
    return docs.where(model.score_column("text") >= queries.GOOD_SCORE)


def unseen_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without lines that an earlier document holds; n_chars follows the new text."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    kept = lines.drop_seen_lines(docs.select("doc_id", "text", others))
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    new = {"text": F.col("text"), "n_chars": n_chars}
    return kept.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id.

    Rows are told apart by a number of their own, since a doc_id can be null or repeated.
    They are written with it, as a second reading could number them otherwise.
    """
    path = new_run_dir(spark, "numbered_documents")
    docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    found = simhash.near_duplicates(rows.select(F.col("number").alias("doc_id"), "row.text"), shingle=4, max_distance=4)
    groups = found.select(F.col("doc_id").alias("number"), "component_id").join(rows.select("number", "row.doc_id"), "number")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "number"))["number"]
    kept = groups.groupBy("component_id").agg(first.alias("number"))
    return rows.join(kept, "number", "left_semi").select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their shares of words."""
    return mixing.mix_sources(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths, none with two documents."""
    return packing.pack(docs, longest=1024)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", unseen_lines),
    ("near-duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the training sequences."""
    folder, docs = new_run_dir(spark, "corpus_pipeline"), documents(spark, tables_dir)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
