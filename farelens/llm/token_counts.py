"""Token counts of documents, by looking up the lengths of their pre-tokens.

A pre-token is a word with the white space before it. No merge of a byte-level tokenizer
crosses its borders, so the tokens of a text are those of its pre-tokens. Their numbers
of tokens are looked up in two tiers:

  * a compact table of frequent pre-tokens, the same for all tasks, broadcast;
  * for the others a cache in each task, filled by the tokenizer itself.

Pre-tokens are counted and looked up where the text is read and never shuffled.
"""

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farelens.llm.tokens import tokenizer_json
from farelens.llm.units import slices, split_units

# Pre-tokens that the broadcast table holds, at most, and the longest of them in bytes: so
# it takes 2 MB at most.
TABLE_SIZE = 1 << 16
TABLE_BYTES = 24
# Pre-tokens that a task remembers, and their longest in bytes.
CACHE_SIZE = 1 << 19
CACHE_BYTES = 64

# Two characters of white space of which only the second is ASCII. Tokenizers see
# them as one gap, so such texts are encoded whole.
_MIXED_SPACE = r"[\x1C-\x1F\x{85}\x{A0}\x{1680}\x{180E}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}][\x09-\x0D\x20]"


# A letter or digit and a sign after it, which is a token of its own.
_SIGNED = r"[0-9A-Za-z][.,!]$"


def _splits_at_words(contents: str) -> bool:
    """Whether a tokenizer file describes a byte-level tokenizer whose tokens never cross
    the start of white space."""
    rules = json.loads(contents)
    before, added = rules.get("pre_tokenizer") or {}, rules.get("added_tokens", [])
    return (
        before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
        and not rules.get("normalizer")
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s|[.,!]$", t["content"]) for t in added)
    )


class TokenCounter:
    """Counts the tokens of texts; one for each task."""

    def __init__(self, contents: str, table: tuple = None):
        """contents: of a tokenizer file; table: frequent pre-tokens and their lengths."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(contents)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_words(contents)
        self._frequent, self._lengths = table or (pa.array([], pa.binary()), np.zeros(0, dtype=np.uint8))
        self._cache = {}
        vocabulary = self._tokenizer.get_vocab()
        space = self._tokenizer.encode(" a", add_special_tokens=False).tokens[0][0]
        self._starts_with_space = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._starts_with_space[[i for token, i in vocabulary.items() if token.startswith(space)]] = True

    def _ids(self, texts: list) -> list:
        some = (self._tokenizer.encode_batch_fast(texts[i:i + 1000], add_special_tokens=False) for i in range(0, len(texts), 1000))
        return [e.ids for found in some for e in found]

    def word_lengths(self, words: list) -> list:
        """Numbers of tokens of pre-tokens (UTF-8 bytes), without the cache. Those that
        start with their only white space, a space, are encoded many at a time: the tokens
        that start with a space tell them apart."""
        simple = [i for i, w in enumerate(words) if w[:1] == b" " and w[1:2].strip()]
        joined = [b"".join(words[i] for i in simple[k:k + 200]).decode() for k in range(0, len(simple), 200)]
        ids = np.array([i for own in self._ids(joined) for i in own], dtype=np.int64)
        lengths = np.zeros(len(words), dtype=np.int64)
        lengths[simple] = np.diff(np.flatnonzero(self._starts_with_space[ids]), append=len(ids))
        others = np.setdiff1d(np.arange(len(words)), simple)
        lengths[others] = [len(own) for own in self._ids([words[i].decode() for i in others.tolist()])]
        return lengths.tolist()

    def _cached_lengths(self, words: list) -> list:
        cache = self._cache
        new = [w for w in words if w not in cache]
        found = dict(zip(new, self.word_lengths(new)))
        lengths = [found[w] if w in found else cache[w] for w in words]
        if len(cache) + len(new) > CACHE_SIZE:
            cache.clear()
        cache.update((w, n) for w, n in found.items() if len(w) <= CACHE_BYTES)
        return lengths

    def _lookup(self, words: pa.Array) -> np.ndarray:
        """Lengths of distinct pre-tokens."""
        place = pc.index_in(words, value_set=self._frequent)
        known = place.is_valid().to_numpy(zero_copy_only=False)
        lengths = np.zeros(len(words), dtype=np.int64)
        lengths[known] = self._lengths[place.drop_null().to_numpy()]
        lengths[~known] = self._cached_lengths(words.filter(pa.array(~known)).to_pylist())
        return lengths

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; 0 for null."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, _MIXED_SPACE) if self._by_word else pa.array(np.ones(len(texts), dtype=bool))
        cut = split_units(pc.if_else(whole, "", texts))
        words = pc.list_flatten(cut).dictionary_encode()
        signed, stems = without_signs(words.dictionary)
        stems = stems.dictionary_encode()
        lengths = self._lookup(stems.dictionary)[stems.indices.to_numpy()] + signed
        counts = np.add.reduceat(lengths[words.indices.to_numpy()], cut.offsets.to_numpy()[:-1] - cut.offsets[0].as_py())
        counts[whole.to_numpy(zero_copy_only=False)] = [len(ids) for ids in self._ids(texts.filter(whole).to_pylist())]
        return counts


def without_signs(words: pa.Array) -> tuple:
    """Whether each pre-token ends in a sign with a token of its own, and the pre-tokens
    without such signs."""
    signed = pc.match_substring_regex(words, _SIGNED)
    return signed.to_numpy(zero_copy_only=False), pc.if_else(signed, pc.binary_slice(words, 0, -1), words)


def frequent_lengths(docs: DataFrame, contents: str, sample: int = 2000) -> tuple | None:
    """The most frequent pre-tokens of about `sample` documents and their numbers of tokens.

    The table spares work but changes no count, so a bounded sample is enough. Each task
    counts its own pre-tokens, and those it saw twice are added up on the driver. Returns
    None for a tokenizer that needs whole texts.
    """
    if not _splits_at_words(contents):
        return None
    share = min(1.0, sample / max(1, docs.count()))

    def count(batches):
        for part in slices(batches, 0):
            found = without_signs(pc.list_flatten(split_units(part.column(0))))[1].value_counts()
            words, n = found.field("values"), found.field("counts")
            often = pc.and_(pc.greater(n, 1), pc.less_equal(pc.binary_length(words), TABLE_BYTES))
            yield pa.RecordBatch.from_arrays([words.filter(often), n.filter(often)], ["word", "n"])

    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("text")
    counts = chosen.mapInArrow(count, "word binary, n bigint").toArrow().group_by("word").aggregate([("n", "sum")])
    counts = counts.sort_by([("n_sum", "descending"), ("word", "ascending")]).slice(0, TABLE_SIZE)
    words = counts.column("word").combine_chunks()
    words = words.chunk(0) if isinstance(words, pa.ChunkedArray) else words
    return words, np.array(TokenCounter(contents).word_lengths(words.to_pylist()), dtype=np.uint8)


def count_tokens(docs: DataFrame, tokenizer: str = None, sample: int = 2000) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of docs.

    `tokenizer` is the path of a tokenizer file, by default the 50k byte-level one.
    Tokens are those of the tokenizers library for the whole text, without special tokens
    around it; special strings inside it count as it counts them. Other than
    byte-level tokenizers get every text whole. A null text counts as empty, with 0
    bytes and tokens. Rows that repeat a doc_id, or have none, are counted each for itself.
    """
    contents = tokenizer_json(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast((contents, frequent_lengths(docs, contents, sample)))

    def count(batches):
        counter = TokenCounter(*shared.value)
        for part in slices(batches, 2):
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(counter.count(part.column(2)))], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    return docs.select(F.col("doc_id").cast("bigint"), size, "text").mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
