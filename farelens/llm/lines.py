"""Removal of lines that an earlier document already holds.

A line counts by its key: the line without surrounding white space, A-Z in lower
case. Only hashes of keys are shuffled. They are range-partitioned and sorted by
(hash, document, position), so a task streams each key's occurrences in document
order and the first one names the document that keeps the line. A key on very many
lines spans several partitions; the first document of a key that runs on from an
earlier partition is handed over in a table of one row per partition.

What comes back is a compressed bitmap of kept lines per document, not text.
"""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.common import in_order, utf8

_KEY = ["high", "low"]


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """(high, low, doc_id, version, line): the 128-bit key hash and the position of
    each line whose key has at least `min_chars` code points."""

    def compute(batches):
        for batch in batches:
            digests, rows, places = [], [], []
            for row, text in enumerate(utf8(batch.column(2))):
                for place, line in enumerate(text.lower().split(b"\n")):
                    key = line.strip()
                    if len(key) >= 4 * min_chars or len(key) >= min_chars and len(key.decode()) >= min_chars:
                        digests.append(xxhash.xxh3_128_digest(key))
                        rows.append(row)
                        places.append(place)
            halves = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch.column(0).take(rows),
                 batch.column(1).take(rows), pa.array(places, pa.int32())],
                [*_KEY, "doc_id", "version", "line"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("version"), "text").where(
        "doc_id IS NOT NULL"
    ).mapInArrow(compute, "high bigint, low bigint, doc_id bigint, version bigint, line int")


def _first_and_last(frames):
    """Of a sorted partition: its first key, its last key and the first document
    of the last key."""
    first, last = None, None
    for pdf in frames:
        if pdf.empty:
            continue
        keys = pdf[_KEY].to_numpy()
        same = (keys == keys[-1]).all(axis=1)
        start = int(np.argmax(same))  # rows are sorted, so equal keys are neighbours
        if last is None or start > 0 or tuple(keys[0]) != last[:2]:
            last = (*keys[-1].tolist(), int(pdf["doc_id"].iloc[start]))
        if first is None:
            first = (int(pdf["part"].iloc[0]), *keys[0].tolist())
    if first:
        yield pd.DataFrame([first + last], columns=["part", "high", "low", "last_high", "last_low", "last_doc"])


def keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """(doc_id, version, keep) for every document that loses lines.

    `keep` is a zlib-compressed bitmap with a bit per line, 1 for kept; lines after
    its end are kept. `version` is the xxhash64 of the text, so that rows with the
    same doc_id but different texts each find their own bitmap. Lines that occur
    only under one doc_id are kept, however often.
    """
    rows = in_order(_line_hashes(docs, min_chars), *_KEY, "doc_id", "version", "line")
    ends = rows.select("part", *_KEY, "doc_id").mapInPandas(
        _first_and_last, "part int, high bigint, low bigint, last_high bigint, last_low bigint, last_doc bigint"
    )
    # One row per partition: the first document of the key that runs on into it.
    carried, previous = {}, None
    for part, high, low, last_high, last_low, last_doc in sorted(map(tuple, ends.collect())):
        if previous and previous[:2] == (high, low):
            carried[part] = previous[2]
            if (high, low) == (last_high, last_low):
                last_doc = previous[2]
        previous = (last_high, last_low, last_doc)

    def later_occurrences(frames):
        run_key, run_doc = None, None
        for pdf in frames:
            if pdf.empty:
                continue
            keys, docs_ = pdf[_KEY].to_numpy(), pdf["doc_id"].to_numpy()
            starts = np.ones(len(pdf), dtype=bool)
            starts[1:] = (keys[1:] != keys[:-1]).any(axis=1)
            first = docs_[starts]
            if run_key is None:
                first[0] = carried.get(int(pdf["part"].iloc[0]), first[0])
            elif run_key == tuple(keys[0]):
                first[0] = run_doc
            drops = docs_ != first[np.cumsum(starts) - 1]
            run_key, run_doc = tuple(keys[-1]), first[-1]
            yield pdf.loc[drops, ["doc_id", "version", "line"]]

    def bitmaps(batches):
        for batch in batches:
            packed = []
            for dropped in batch.column(2).to_pylist():
                keep = np.ones((max(dropped) // 8 + 1) * 8, dtype=np.uint8)
                keep[dropped] = 0
                packed.append(zlib.compress(np.packbits(keep).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(packed, pa.binary())], ["doc_id", "version", "keep"]
            )

    later = rows.mapInPandas(later_occurrences, "doc_id bigint, version bigint, line int")
    return later.groupBy("doc_id", "version").agg(F.collect_set("line")).mapInArrow(
        bitmaps, "doc_id bigint, version bigint, keep binary"
    )


def _apply_bitmap(text: pd.Series, keep: pd.Series) -> pd.DataFrame:
    out = []
    for t, k in zip(text, keep):
        lines = (t or "").split("\n")
        if k is None:
            out.append((t, len(lines), 0))
            continue
        bits = np.unpackbits(np.frombuffer(zlib.decompress(k), dtype=np.uint8))
        kept = [line for i, line in enumerate(lines) if i >= len(bits) or bits[i]]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])


def drop_seen_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """docs with the lines removed that an earlier document holds.

    A key of at least `min_chars` code points found under two or more doc_ids
    stays only in the smallest one. All columns and rows are kept, and the
    struct column `lines` (n_lines before, n_dropped) is added or replaced. A null
    text stays null and counts as one empty line; rows without a doc_id keep
    their lines and do not count as holders of any.
    """
    apply_bitmap = F.pandas_udf(_apply_bitmap, "text string, n_lines bigint, n_dropped bigint")
    rows = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("version")
    )
    kept = rows.join(keep_bitmaps(docs, min_chars), ["doc_id", "version"], "left").select(
        "row", apply_bitmap("row.text", "keep").alias("kept")
    )
    return kept.select(
        F.col("row").withField("text", F.col("kept.text")).withField(
            "lines", F.struct("kept.n_lines", "kept.n_dropped")
        ).alias("row")
    ).select("row.*")
