"""Fill-in-the-middle training texts.

A share of the documents is cut into prefix, middle and suffix at the borders of units
(words with the white space before them), and put together again with the middle last,
so that a model learns to fill gaps:

  psm   <P>prefix<S>suffix<M>middle
  spm   <S>suffix<P>prefix<M>middle

Where a document is cut depends on its doc_id and the seed only. Documents are cut where
they are read, a slice of a batch at a time; nothing is shuffled.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.units import slices, split_units

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def _draws(doc_id: Column, seed: int) -> list:
    """Four numbers below 2**32 from the SHA-256 of seed and doc_id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint").alias(f"draw{i}") for i in range(4)]


def _part(units: pa.Array, parent: np.ndarray, wanted: np.ndarray, n_texts: int) -> pa.Array:
    """For each text, its wanted units joined."""
    ends = np.cumsum(np.bincount(parent[wanted], minlength=n_texts))
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), units.filter(pa.array(wanted)))
    return pc.binary_join(lists, b"").cast(pa.string())


def _rearranged(texts: pa.Array, draws: list, rate: int, spm: int) -> list:
    """Columns n_units, form, prefix_chars, middle_chars and text for a slice of texts."""
    cut, texts = split_units(texts), pc.fill_null(texts, "")
    empty = pc.equal(texts, "").to_numpy(zero_copy_only=False)
    marked = pc.match_substring_regex(texts, "|".join((PREFIX, SUFFIX, MIDDLE))).to_numpy(zero_copy_only=False)
    n = np.where(empty, 0, pc.list_value_length(cut).to_numpy()).astype(np.int64)
    plain = empty | marked | (draws[2] % 100 >= rate)

    units, parent = pc.list_flatten(cut), pc.list_parent_indices(cut).to_numpy()
    ordinal = np.arange(len(units)) - (np.cumsum(np.bincount(parent, minlength=len(n))) - np.bincount(parent, minlength=len(n)))[parent]
    a, b = draws[0] % (n + 1), draws[1] % (n + 1)
    first, last, open_ = np.minimum(a, b)[parent], np.maximum(a, b)[parent], ~plain[parent]
    prefix = _part(units, parent, open_ & (ordinal < first), len(n))
    middle = _part(units, parent, open_ & (ordinal >= first) & (ordinal < last), len(n))
    suffix = _part(units, parent, open_ & (ordinal >= last), len(n))

    form = np.where(plain, "plain", np.where(draws[3] % 100 < spm, "spm", "psm"))
    psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    is_plain = pa.array(plain)
    return [
        pa.array(n), pa.array(form.tolist(), pa.string()),
        *(pc.if_else(is_plain, None, pc.utf8_length(x).cast(pa.int64())) for x in (prefix, middle)),
        pc.if_else(is_plain, texts, pc.if_else(pa.array(form == "spm"), spm, psm)),
    ]


def fill_in_middle(docs: DataFrame, rate: int = 50, spm: int = 80, seed: int = 42) -> DataFrame:
    """(doc_id, n_units, form, prefix_chars, middle_chars, text) for every row of docs.

    About `rate` percent of the documents are rearranged, and `spm` percent of those have
    the suffix first. form is 'psm', 'spm' or 'plain'. Null texts count as empty. Empty
    texts, and those that hold one of the markers, stay plain: as they are, with null in
    prefix_chars and middle_chars. Rows that repeat a doc_id are cut by the same numbers;
    rows without one share theirs. Other columns of docs are left out.
    """

    def rearrange(batches):
        for part in slices(batches, 1):
            draws = [part.column(i).to_numpy() for i in range(2, 6)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *_rearranged(part.column(1), draws, rate, spm)],
                ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "text"])

    doc_id = F.col("doc_id").cast("bigint")
    return docs.select(doc_id.alias("doc_id"), "text", *_draws(doc_id, seed)).mapInArrow(
        rearrange, "doc_id bigint, n_units bigint, form string, prefix_chars bigint, middle_chars bigint, text string")


def original_text(text: str, form: str) -> Column:
    """The text that a document had before it was rearranged. Its parts hold no marker, so
    the markers split it into an empty start and three parts."""
    parts = F.split(text, "|".join((PREFIX, SUFFIX, MIDDLE)))
    joined = lambda *order: F.concat(*[F.element_at(parts, i) for i in order])
    return F.when(F.col(form) == "psm", joined(2, 4, 3)).when(F.col(form) == "spm", joined(3, 4, 2)).otherwise(F.col(text))
