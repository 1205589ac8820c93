"""Each text operator over a whole folder of tables.

Every function takes (spark, tables_dir) and reads all of the documents table, and
labels where it learns from them. Texts, token ids and spans are returned as checksums
and counts, so that results stay small beside the corpus.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm import (classifier, infill, language, lines, merkle, mixing, packing, passages, quality, simhash, token_counts,
                          token_files, whitening)
from farelens.llm.common import checkpointed, documents, in_order, running_total
from farelens.streaming.workspace import new_run_dir

# Documents whose score is at least this are predicted to be good.
GOOD_SCORE = 0.3


def fold(doc_id: str, folds: int):
    """A document's fold, from the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix by source takes of every document."""
    return mixing.mixing_plan(documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    return quality.quality_rules(documents(spark, tables_dir))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document before and after an edit, and their likeness.

    The edit replaces the last third of a document by the start of the document with the
    next smaller doc_id (for the smallest: the largest). Null is the smallest, and rows with
    equal doc_ids follow their places in the files. near_edited and near_next compare
    the document's tree with that of the edited text and that of the other document.
    """
    # A doc_id can be null or repeated; with its place in the files each row has a key of its own.
    docs = documents(spark, tables_dir).select(
        F.struct("doc_id", "_metadata.file_path", "_metadata.row_index").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    # Only ids and lengths are ordered; the last id of each range partition is handed on.
    ids = in_order(docs.select("row", F.length("text").alias("n_chars")), "row")
    before = F.coalesce(F.lag("last").over(Window.orderBy("part")), F.max("last").over(Window.partitionBy()))
    parts = ids.groupBy("part").agg(F.max("row").alias("last")).select("part", before.alias("before"))
    previous = F.coalesce(F.lag("row").over(Window.partitionBy("part").orderBy("row")), "before")
    wanted = ids.join(parts, "part").select(
        F.col("row").alias("for_row"), previous.alias("row"), "n_chars", F.floor(F.col("n_chars") / 3).cast("int").alias("tail")
    )
    given = docs.join(wanted, "row").select(
        F.col("for_row").alias("row"), "n_chars", "tail", F.substring("text", F.lit(1), F.col("tail")).alias("start"),
        merkle.merkle_tree("text").alias("next_tree"),
    )
    both = docs.join(given, "row").select(
        "row.doc_id", F.col("n_chars").cast("bigint").alias("n_chars"), "text", "next_tree",
        F.concat(F.substring("text", F.lit(1), F.col("n_chars") - F.col("tail")), "start").alias("edited"),
    )
    trees = both.select("doc_id", "n_chars", "next_tree", F.sha2("edited", 256).alias("edited_sha256"),
                        merkle.merkle_tree("text").alias("tree"), merkle.merkle_tree("edited").alias("edited_tree"))
    return trees.select(
        "doc_id", "n_chars", "edited_sha256", merkle.fingerprint("tree").alias("fingerprint"),
        merkle.fingerprint("edited_tree").alias("edited_fingerprint"),
        merkle.likeness("tree", "edited_tree").alias("near_edited"), merkle.likeness("tree", "next_tree").alias("near_next"),
    )


def lines_seen_before(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the lines of earlier documents."""
    return lines.drop_seen_lines(documents(spark, tables_dir)).select(
        "doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = documents(spark, tables_dir)
    models = language.train_language_models(docs.where(fold("doc_id", 4) != 2))
    return language.identify_languages(docs, models).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "accepted"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and its group of near-duplicates."""
    found = simhash.near_duplicates(documents(spark, tables_dir), shingle=4, max_distance=4)
    return found.select("doc_id", simhash.hex_fingerprint("fingerprint").alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as training sequences of at most 1024 tokens."""
    return packing.pack(documents(spark, tables_dir), longest=1024).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("bigint").alias("offset"),
    )


def quality_model(stats: DataFrame, spark: SparkSession, tables_dir: str) -> classifier.QualityModel:
    """A quality model from the labels of four of five folds."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(fold("doc_id", 5) != 0)
    return classifier.train_quality_model(stats, labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A trained quality score for every document."""
    stats = checkpointed(classifier.document_statistics(documents(spark, tables_dir)))
    model = quality_model(stats, spark, tables_dir)
    return model.score_statistics(stats).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere."""
    return passages.remove_repeated_passages(documents(spark, tables_dir), window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids, written to token files and read back from them."""
    path = new_run_dir(spark, "token_files")
    token_files.write_token_files(documents(spark, tables_dir), path)
    found = token_files.read_token_files(spark, path).select("doc_id", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
    return running_total(checkpointed(found), "doc_id", "n_tokens", "start").select("doc_id", "start", "n_tokens", "ids_crc32")


def infill_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged for filling gaps, with checksums of the new text
    and of the text restored from it."""
    changed = infill.fill_in_middle(documents(spark, tables_dir))
    return changed.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
        F.sha2(infill.original_text("text", "form"), 256).alias("restored_sha256"),
    )


def whole_entries(entries: np.ndarray) -> np.ndarray:
    """Entries of embeddings as whole numbers, in steps of 1/1024."""
    return np.floor(1024 * entries.astype(np.float64)).astype(np.int64) + 100_000


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading eight whitened components of every embedding, one row for each.

    Entries are brought to whole numbers first, so that sums are exact. deviation is the
    squared distance from the mean times n squared, and null where it exceeds a long.
    """
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors, "embedding", components=8, numbers=whole_entries)
    if model is None:
        model = whitening.Whitening(1, [0], whole_entries)
    found = model.transform(vectors, "embedding", deviation="deviation")
    share = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(share, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(documents(spark, tables_dir)).withColumn("over_limit", F.col("n_tokens") > 512)
