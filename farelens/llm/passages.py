"""Removal of passages that occur more than once in a corpus.

A window is a number of consecutive words. A word is removed if a window that covers
it has the same words as a window anywhere else. This takes three passes:

  1. Every window has an anchor: of the phrases in it, the one with the lowest hash.
     Equal windows have equal anchors, and neighbouring windows mostly share theirs,
     so there are few. Anchors that occur once are settled: so are their windows.
  2. The windows whose anchors recur are compared themselves, by hashes of 128 bits: among
     10^13 windows, the chance that any two different ones share such a hash is below one
     in 10^12. Those found twice confirm a recurring passage.
  3. The hashes show where a document holds confirmed passages. Their texts are compiled
     into Aho-Corasick automata of bounded size, which mark the words in that document.

Documents are dealt into blocks of bounded size. For a comparison, a block sends each of
its hashes once (twice if it has it more than once) to the shard of that hash, and
gets back those that recur. So a passage that a third of all documents share reaches a
shard once per block, not once per document.
"""

from itertools import compress

import ahocorasick
import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters of text in a block, words in an anchor phrase and characters of passages in
# one automaton.
BLOCK_CHARS = 8_000_000
PHRASE = 8
AUTOMATON_CHARS = 1_000_000

# Hashes of phrases and of windows. The latter are 16 bytes, which numpy sorts as a string.
SHORT, LONG = np.dtype(np.uint64), np.dtype("S16")


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a = (a ^ (a >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + b
    return a ^ (a >> np.uint64(32))


def sliding(values: np.ndarray, width: int, join) -> np.ndarray:
    """join over every `width` neighbouring values, in log(width) steps. Wider spans
    are joined from two shorter ones, which may overlap."""
    if len(values) < width:
        return values[:0]
    done = 1
    while done < width:
        step = min(done, width - done)
        values = join(values[:-step], values[step:])
        done += step
    return values


def word_hashes(words: list, digest=xxhash.xxh3_64_intdigest) -> np.ndarray:
    return np.fromiter(map(digest, words), dtype=SHORT, count=len(words))


def phrase_hashes(hashes: np.ndarray, window: int) -> tuple:
    """Hashes of the phrases of a text, from those of its words, and each window's anchor."""
    phrase = min(PHRASE, window)
    phrases = sliding(hashes, phrase, _mixed)
    return phrases, sliding(phrases, window - phrase + 1, np.minimum)


def long_hashes(words: list, window: int, windows: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The hashes of the chosen windows, each with a second half from another hash of its words."""
    if not chosen.any():
        return np.zeros(0, LONG)
    second = sliding(word_hashes(words, xxhash.xxh64_intdigest), window, _mixed)
    return np.stack([windows[chosen], second[chosen]], axis=1).view(LONG).ravel()


def anchors(phrases: np.ndarray, lowest: np.ndarray, width: int) -> np.ndarray:
    """The phrases that are the anchor of some window, one entry per place."""
    if not len(lowest):
        return lowest
    around = np.pad(lowest, width - 1)
    return phrases[sliding(around, width, np.maximum) == phrases]


def _dealt(hashes: list, kind: np.dtype, block: int, shards: int) -> pd.DataFrame:
    """A block's hashes by shard; those it has more than once are sent twice."""
    values, n = np.unique(np.concatenate([np.zeros(0, kind), *hashes]), return_counts=True)
    values = np.repeat(values, np.minimum(n, 2))
    shard = (values.view(SHORT)[::kind.itemsize // 8] % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    found, starts = np.unique(shard[order], return_index=True)
    return pd.DataFrame({"shard": found, "block": block,
                         "hashes": [x.tobytes() for x in np.split(values[order], starts[1:])][: len(found)]})


def _recurring(pdf: pd.DataFrame, kind: np.dtype) -> pd.DataFrame:
    """Of the hashes in one shard, those that occur twice, for each block that has them."""
    sent = [np.frombuffer(x, dtype=kind) for x in pdf["hashes"]]
    values, n = np.unique(np.concatenate(sent), return_counts=True)
    twice = values[n > 1]
    back = [np.unique(x[_isin(x, twice)]) for x in sent]
    return pd.DataFrame({"block": pdf["block"], "hashes": [x.tobytes() for x in back]})[[len(x) > 0 for x in back]]


def _isin(values: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    if not len(sorted_set):
        return np.zeros(len(values), dtype=bool)
    return sorted_set[np.minimum(np.searchsorted(sorted_set, values), len(sorted_set) - 1)] == values


def _sorted_set(pdf: pd.DataFrame, kind: np.dtype) -> np.ndarray:
    return np.sort(np.frombuffer(b"".join(pdf["hashes"]), dtype=kind))


def _words(text) -> list:
    return (text or "").encode().split()


class _Automaton:
    """Windows of some documents; run() marks where they occur in these documents."""

    def __init__(self, window: int):
        self.window, self.windows, self.chars, self.docs = window, set(), 0, {}

    def add(self, passage: str, doc: int, text: str, ends: np.ndarray, covered: np.ndarray):
        if passage not in self.windows:
            self.windows.add(passage)
            self.chars += len(passage)
        self.docs[doc] = text, ends, covered

    def run(self):
        if not self.windows:
            return
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for passage in self.windows:
            automaton.add_word(passage)
        automaton.make_automaton()
        for text, ends, covered in self.docs.values():
            last = np.searchsorted(ends, [end for end, _ in automaton.iter(text)])
            # A window adds one where it starts and takes one off after its end.
            change = np.bincount(last - self.window + 1, minlength=len(ends) + 1) - np.bincount(last + 1, minlength=len(ends) + 1)
            covered |= np.cumsum(change)[:-1] > 0


def _remove(texts: list, recurring: np.ndarray, window: int):
    """(words, removed words, rest) of each text."""
    out, automaton = [], _Automaton(window)
    halves = np.sort(recurring.view(SHORT)[::2])
    for i, words in enumerate(map(_words, texts)):
        covered = np.zeros(len(words), dtype=bool)
        out.append((words, covered))
        windows = sliding(word_hashes(words), window, _mixed)
        again = _isin(windows, halves)
        again[again] = _isin(long_hashes(words, window, windows, again), recurring)
        if not again.any():
            continue
        # As Latin-1, each byte is a character; spaces at both ends keep matches to whole words.
        text = b" ".join([b"", *words, b""]).decode("latin-1")
        ends = np.cumsum([len(w) + 1 for w in words])
        edges = np.flatnonzero(np.diff(again, prepend=False, append=False))
        for first, stop in zip(edges[::2].tolist(), edges[1::2].tolist()):
            # Windows side by side, and the last one, cover the whole passage.
            for at in [*range(first, stop - 1, window), stop - 1]:
                begin = ends[at - 1] if at else 0
                automaton.add(text[begin:ends[at + window - 1] + 1], i, text, ends, covered)
                if automaton.chars > AUTOMATON_CHARS:
                    automaton.run()
                    automaton = _Automaton(window)
    automaton.run()
    return [(len(w), int(c.sum()), b" ".join(compress(w, (~c).tolist())).decode()) for w, c in out]


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row of docs.

    text is what is left: the words joined by one space. Rows are judged by what they
    held at the start, so every copy of a passage goes, and rows that repeat a document
    empty each other. Null texts have no words.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = chars // BLOCK_CHARS + 1
    shards, width = n_blocks // 4 + 1, window - min(PHRASE, window) + 1
    blocks = docs.select(
        F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(n_blocks)).alias("block"), F.col("doc_id").cast("bigint"), "text"
    ).groupBy("block")
    sent, back = "shard bigint, block bigint, hashes binary", "block bigint, hashes binary"

    def send_anchors(pdf):
        found = (phrase_hashes(word_hashes(_words(t)), window) for t in pdf["text"])
        return _dealt([anchors(phrases, lowest, width) for phrases, lowest in found], SHORT, pdf["block"].iloc[0], shards)

    def send_windows(pdf, recurring):
        known, out = _sorted_set(recurring, SHORT), []
        for text in pdf["text"] if len(known) else ():
            words = _words(text)
            hashes = word_hashes(words)
            chosen = _isin(phrase_hashes(hashes, window)[1], known)
            out.append(long_hashes(words, window, sliding(hashes, window, _mixed), chosen))
        return _dealt(out, LONG, pdf["block"].iloc[0] if len(pdf) else 0, shards)

    def remove(pdf, recurring):
        rest = _remove(pdf["text"].tolist(), _sorted_set(recurring, LONG), window)
        return pd.DataFrame(rest, columns=["n_words", "n_removed", "text"]).assign(doc_id=pdf["doc_id"].to_numpy())

    found = blocks.applyInPandas(send_anchors, sent).groupBy("shard").applyInPandas(lambda pdf: _recurring(pdf, SHORT), back)
    found = blocks.cogroup(found.groupBy("block")).applyInPandas(send_windows, sent)
    found = found.groupBy("shard").applyInPandas(lambda pdf: _recurring(pdf, LONG), back)
    return blocks.cogroup(found.groupBy("block")).applyInPandas(
        remove, "doc_id bigint, n_words bigint, n_removed bigint, text string"
    )
