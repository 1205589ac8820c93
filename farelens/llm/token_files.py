"""Token ids in compact files, read back with numpy table lookups.

Ids are renumbered by how often they occur in the whole corpus, so the most frequent
256 take one byte, the next 65,280 two, and so on. The lengths stand apart from the
bytes: a control byte holds two bits for each of four ids. Without branches on the
data, a block is decoded by looking its control bytes up in a table.

A folder of token files holds two Parquet tables, so any store that Spark writes to
will do: `ids` has a row (rank, id) for each id of the vocabulary that occurs, and
`documents` a row (doc_id, n_tokens, control, data) per document, in ascending order of
doc_id over its files.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm.tokens import BatchEncoder, tokenizer_json

# For each control byte, the lengths in bytes of its four ids.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1
# The bits of a number of 0 to 4 bytes.
OWN_BYTES = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], dtype="<u4")
# Documents coded at once.
SLICE = 1000


def encode_ranks(ranks: np.ndarray, sizes: np.ndarray) -> tuple:
    """Lists of the (control, data) bytes of several documents. Their ranks, unsigned
    numbers of at most 32 bits, lie one after the other, `sizes` of them each; a size is
    a multiple of four."""
    stored = np.ones((len(ranks), ranks.itemsize), dtype=bool)
    codes = np.zeros(len(ranks), dtype=np.uint8)
    for octet in range(1, ranks.itemsize):
        stored[:, octet] = ranks >= 1 << 8 * octet
        codes += stored[:, octet]
    # Four codes lie in one number; shifts bring them side by side into its lowest byte.
    four = codes.view("<u4")
    control = (four | four >> 6 | four >> 12 | four >> 18).astype(np.uint8)
    data = np.compress(stored.reshape(-1), ranks.view(np.uint8))
    quads = np.cumsum(sizes) // 4
    octets = np.concatenate(([0], np.cumsum(LENGTHS.sum(axis=1)[control])))[quads]
    return _cut(control.tobytes(), quads), _cut(data.tobytes(), octets)


def decode_ranks(control: bytes, data: bytes) -> np.ndarray:
    """The numbers that encode_ranks has stored, of one document or of several joined ones."""
    lengths = LENGTHS[np.frombuffer(control, dtype=np.uint8)].reshape(-1)
    # Each number is read as four bytes, of which it keeps its own.
    fours = np.ndarray(len(data), "<u4", data + bytes(3), strides=(1,))
    return fours[np.cumsum(lengths) - lengths] & OWN_BYTES[lengths]


def _cut(joined: bytes, ends: np.ndarray) -> list:
    return [joined[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]


def _filled(sizes: np.ndarray) -> np.ndarray:
    """Documents are stored with ids 0 after their end, up to a multiple of four."""
    return -(-sizes // 4) * 4


def write_token_files(docs: DataFrame, path: str, tokenizer: str = None) -> None:
    """Encode every text, each followed by id 0, into token files at `path`.

    A null text counts as empty. Rows that repeat a doc_id are stored next to each
    other. The texts are tokenized once, into the table `raw` beside the files.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json(tokenizer))

    def tokenize(batches):
        encoder = BatchEncoder(shared.value)
        for batch in batches:
            dtype = encoder.smallest_dtype
            ids = encoder.encode(batch.column(1), dtype)
            sizes = [len(x) // np.dtype(dtype).itemsize for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "n_tokens", "ids"],
            )

    docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize, "doc_id bigint, n_tokens bigint, ids binary"
    ).write.option("compression", "zstd").parquet(f"{path}/raw")
    raw = spark.read.parquet(f"{path}/raw")

    def count(batches):
        totals = np.zeros(0, dtype=np.int64)
        for batch in _slices(batches):
            ids = batch.column(1).to_pylist()
            width = len(ids[0]) // batch.column(0)[0].as_py()
            found = np.bincount(np.frombuffer(b"".join(ids), dtype=f"<u{width}"))
            if len(found) > len(totals):
                found, totals = totals, found
            totals[: len(found)] += found
        ids = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(totals[ids], pa.int64())], ["id", "n"])

    # No more rows than the vocabulary has ids, however large the corpus.
    counts = raw.select("n_tokens", "ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    counts.select((F.row_number().over(Window.orderBy(F.desc("n"), "id")) - 1).alias("rank"), "id").coalesce(1).write.parquet(
        f"{path}/ids"
    )
    by_rank = _ids_by_rank(spark, path)
    rank_of = np.zeros(by_rank.max(initial=0) + 1, dtype="<u2" if len(by_rank) <= 1 << 16 else "<u4")
    rank_of[by_rank] = np.arange(len(by_rank))
    ranks = spark.sparkContext.broadcast(rank_of)

    def encode(batches):
        for batch in _slices(batches):
            sizes, ids = batch.column(1).to_numpy(), batch.column(2).to_pylist()
            width = len(ids[0]) // sizes[0]
            filled = _filled(sizes)
            joined = b"".join(x for own, n in zip(ids, filled.tolist()) for x in (own, bytes(n * width - len(own))))
            control, data = encode_ranks(ranks.value[np.frombuffer(joined, dtype=f"<u{width}")], filled)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(control, pa.binary()), pa.array(data, pa.binary())],
                ["doc_id", "n_tokens", "control", "data"],
            )

    raw.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        encode, "doc_id bigint, n_tokens bigint, control binary, data binary"
    ).write.option("compression", "zstd").parquet(f"{path}/documents")


def _slices(batches):
    for batch in batches:
        for i in range(0, batch.num_rows, SLICE):
            yield batch.slice(i, SLICE)


def _ids_by_rank(spark: SparkSession, path: str) -> np.ndarray:
    rows = spark.read.parquet(f"{path}/ids").toPandas().sort_values("rank")
    return rows["id"].to_numpy(dtype=np.int64)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, n_tokens, tokens) of every document, tokens as little-endian unsigned
    32-bit ids."""
    ids = spark.sparkContext.broadcast(_ids_by_rank(spark, path).astype("<u4"))

    def decode(batches):
        for batch in _slices(batches):
            sizes = batch.column(1).to_numpy()
            tokens = ids.value[decode_ranks(b"".join(batch.column(2).to_pylist()), b"".join(batch.column(3).to_pylist()))].tobytes()
            firsts = np.cumsum(_filled(sizes)) - _filled(sizes)
            tokens = [tokens[4 * a:4 * b] for a, b in zip(firsts.tolist(), (firsts + sizes).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(tokens, pa.binary())], ["doc_id", "n_tokens", "tokens"]
            )

    return spark.read.parquet(f"{path}/documents").select("doc_id", "n_tokens", "control", "data").mapInArrow(
        decode, "doc_id bigint, n_tokens bigint, tokens binary"
    )
