"""Fill-in-the-middle, whitening and token counts, against plain Python."""

import hashlib
import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farelens.llm import infill, token_counts, whitening
from tests.llm.conftest import ROWS

# Made-up texts with unusual gaps, special strings and markers.
TEXTS = [
    None, "", " ", " \t\n", "a", "a b", " a  b ", "x\n\n y\x0b\x0cz\r", "é   b", "a   b", "  \n x", "a\x1c b", "a\x85\n\nb",
    "one <P> two", "three<S>", "<M>", "<P", "ends with < and <S", "x<|endoftext|> b", "y <|endoftext|>  z", "<|endoftext|>.", "a.b, c., d*. e1! \nf.\n g's. \"h\". í, ...!",
    "don't 'll  s", "\x00 \x01", "word " * 300_000, "日本語 テキスト。 ok", "😀 😀😀", "many many words in a row and some more of them",
]


def rearranged(doc_id, text, rate=50, spm=80, seed=42):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<P>|<S>|<M>", text) or h[2] % 100 >= rate:
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < spm:
        return doc_id, len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return doc_id, len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_texts_are_cut_by_their_numbers_and_restored(spark, odd_docs):
    rows = [(i, t) for i in range(0, 300, 100) for i, t in enumerate(TEXTS, i)] + [(5, "a b c"), (5, "a b c"), (None, "a b c")]
    for docs, given in ((spark.createDataFrame(rows, "doc_id bigint, text string"), rows), (odd_docs, [r[:2] for r in ROWS])):
        for options in ({}, {"rate": 100, "spm": 50, "seed": 1}):
            found = infill.fill_in_middle(docs, **options).withColumn("restored", infill.original_text("text", "form")).collect()
            expected = [rearranged(*r, **options) for r in given]
            assert sorted((tuple(r)[:6] for r in found), key=str) == sorted(expected, key=str)
            assert sorted(r.restored for r in found) == sorted(t or "" for _, t in given)
    assert {r.form for r in found} >= {"plain", "psm", "spm"}


def test_token_counts_are_those_of_the_library(spark, odd_docs):
    path = os.environ["TOKENIZER_DIR"]
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(5, "a b"), (None, "a b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    # The second tokenizer drops white space and case, so texts are encoded whole.
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        library = Tokenizer.from_file(os.path.join(path, name))
        count = lambda t: len(library.encode(t or "", add_special_tokens=False).ids)
        for table, given in ((docs, rows), (odd_docs, [r[:2] for r in ROWS])):
            found = token_counts.count_tokens(table, os.path.join(path, name)).collect()
            expected = [(d, len((t or "").encode()), count(t)) for d, t in given]
            assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_counts_do_not_depend_on_table_and_cache(monkeypatch):
    import pyarrow as pa

    contents, texts = token_counts.tokenizer_json(), pa.array(TEXTS)
    expected = token_counts.TokenCounter(contents).count(texts).tolist()
    monkeypatch.setattr(token_counts, "CACHE_SIZE", 3)
    words = pa.array([b" b", b"many", b" word"])
    counter = token_counts.TokenCounter(contents, (words, np.array([1, 1, 1], dtype=np.uint8)))
    assert [counter.count(texts).tolist() for _ in range(2)] == [expected] * 2


def vectors_of(spark, rows):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "id bigint, vector array<bigint>")


def test_whitened_vectors_match_a_full_decomposition(spark):
    rng = np.random.default_rng(3)
    rows = np.floor(rng.normal(size=(900, 12)) * np.arange(1, 13) ** 2 * 100 + 1e5).astype(int)
    rows = [*rows.tolist(), *[rows[0].tolist()] * 300, None, [None] * 12, [1, 2], []]
    vectors = vectors_of(spark, rows).repartition(5)
    model = whitening.fit_whitening(vectors, components=4)
    kept = np.array([r for r in rows if r and len(r) == 12 and r[0] is not None])
    values, directions = np.linalg.eigh(np.cov(kept.T, bias=True))
    assert model.n == 1200 and model.sums == kept.sum(axis=0).tolist() and model.identity_error < 1e-9
    assert model.values == pytest.approx(values[::-1][:4], rel=1e-12)
    assert model.explained == pytest.approx(values[::-1][:4] / values.sum(), rel=1e-12)
    found = model.transform(vectors, deviation="away").collect()
    assert len(found) == len(rows)
    assert [r.away for r in found if r.whitened is None] == [None] * 4
    found = [r for r in found if r.whitened is not None]
    expected = (kept - kept.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    usable = [i for i, r in enumerate(rows) if r and len(r) == 12 and r[0] is not None]
    for row in found:
        assert np.abs(row.whitened) == pytest.approx(np.abs(expected[usable.index(row.id)]), abs=1e-9)
        assert row.away == sum((1200 * x - s) ** 2 for x, s in zip(rows[row.id], model.sums))
    assert len(found) == 1200


def test_whitening_of_odd_tables(spark):
    assert whitening.fit_whitening(vectors_of(spark, [None, [None, 1]])) is None
    same = whitening.fit_whitening(vectors_of(spark, [[3, 4]] * 5))
    assert same.n == 5 and len(same.values) == 0
    assert [r.whitened for r in same.transform(vectors_of(spark, [[3, 4]])).collect()] == [[]]
    real = spark.createDataFrame([([1.0, math.nan],), ([math.inf, 1.0],), ([1.0, 2.0],), ([2.0, 4.0],)], "vector array<double>")
    model = whitening.fit_whitening(real)
    assert model.n == 2 and model.values == pytest.approx([1.25]) and model.explained == pytest.approx([1.0])


def test_deviations_end_where_a_long_does():
    # Their squares are just below 2^63, at 2^63, far above it, and small.
    model = whitening.Whitening(1, [0, 0])
    rows = np.array([[3037000499, 0], [2 ** 31, 2 ** 31], [2 ** 40, 1], [3, 4]])
    assert model.deviations(rows).to_pylist() == [3037000499 ** 2, None, None, 25]


@pytest.mark.parametrize("case", ["random", "all equal", "rank one", "zero", "clusters"])
def test_leading_eigenpairs(case):
    rng = np.random.default_rng(5)
    square = rng.normal(size=(20, 20))
    turn = np.linalg.qr(square)[0]
    matrix = {"random": square @ square.T, "all equal": 7 * np.eye(20), "rank one": np.outer(square[0], square[0]),
              "zero": np.zeros((20, 20)), "clusters": turn @ np.diag([9.0, 9, 9, 8, 8 - 1e-13, *range(15)]) @ turn.T}[case]
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.leading_eigenpairs(matrix, 8)
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:8], abs=1e-12)
    assert vectors.T @ vectors == pytest.approx(np.eye(8), abs=1e-12)
    assert matrix @ vectors == pytest.approx(vectors * values, abs=1e-12)


def test_empty_tables(no_docs):
    assert infill.fill_in_middle(no_docs).count() == 0
    assert token_counts.count_tokens(no_docs).count() == 0
