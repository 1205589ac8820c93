"""Packing documents into training sequences of power-of-two lengths.

A document's tokens are cut into pieces by the binary form of their number: as many
pieces of the full length as fit, then one for each set bit of the rest, longest
first. Each piece is a sequence of its own. So no sequence holds two documents, no
token is lost and nothing is padded; sequences of one length form a bucket, from which
a trainer draws batches (write_buckets stores them apart).

Pieces are cut where the text is read. Nothing is shuffled.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.tokens import BatchEncoder, tokenizer_json


def binary_lengths(n: int, longest: int) -> list:
    """n as a sum of powers of two, at most `longest` each, in falling order."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(longest.bit_length(), -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, longest: int = 1024, tokenizer: str = None) -> DataFrame:
    """One row per sequence: doc_id, start (the document's tokens before it), length,
    tokens (little-endian unsigned 32-bit ids), doc_tokens and sequence_id.

    `longest` is a power of two. Each document ends with id 0, so a null or empty
    text gives one sequence of one token. Rows that repeat a doc_id are packed each
    for itself. sequence_id is unique within one result.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def cut(batches):
        encoder = BatchEncoder(shared.value)
        for batch in batches:
            encoded = encoder.encode(batch.column(1))
            for i in range(0, batch.num_rows, 1000):
                rows, starts, pieces, totals = [], [], [], []
                for row, ids in enumerate(encoded[i:i + 1000], i):
                    at = 0
                    for length in binary_lengths(len(ids) // 4, longest):
                        rows.append(row)
                        starts.append(at)
                        pieces.append(ids[4 * at:4 * (at + length)])
                        totals.append(len(ids) // 4)
                        at += length
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                     pa.array([len(p) // 4 for p in pieces], pa.int64()), pa.array(pieces, pa.binary()),
                     pa.array(totals, pa.int64())],
                    ["doc_id", "start", "length", "tokens", "doc_tokens"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        cut, "doc_id bigint, start bigint, length bigint, tokens binary, doc_tokens bigint"
    ).withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Sequences as Parquet files with a folder for each length."""
    sequences.write.partitionBy("length").parquet(path)
