"""Operators with an exact result, against plain Python over the same rows."""

import collections
import hashlib
import re

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farelens.llm import lines, merkle, mixing, packing, passages, quality, queries, simhash, token_files, tokens
from farelens.operators import components
from tests.llm.conftest import ROWS

SPACES = " \t\n\x0b\x0c\r"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def test_lines_stay_in_the_first_document_only(odd_docs):
    key = lambda line: lower(line.strip(SPACES))
    holders = collections.defaultdict(set)
    for doc_id, text, *_ in ROWS:
        for line in (text or "").split("\n"):
            if doc_id is not None:
                holders[key(line)].add(doc_id)
    expected = []
    for doc_id, text, *_ in ROWS:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if doc_id is None or len(key(x)) < 10 or min(holders[key(x)]) == doc_id]
        expected.append((doc_id, None if text is None else "\n".join(kept), len(all_lines), len(all_lines) - len(kept)))
    found = lines.drop_seen_lines(odd_docs)
    assert found.columns == [*odd_docs.columns, "lines"]
    rows = [(r.doc_id, r.text, r.lines.n_lines, r.lines.n_dropped) for r in found.collect()]
    assert sorted(rows, key=str) == sorted(expected, key=str)


def test_a_line_that_fills_whole_partitions_stays_once(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("a very common line\nx").alias("text"))
    docs = docs.repartition(5)
    dropped = lines.drop_seen_lines(docs).groupBy("lines.n_dropped").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    assert {r.n_dropped: (r.n, r["first"]) for r in dropped.collect()} == {0: (1, 0), 1: (399, 1)}


def reference_print(text, shingle=4):
    found = words(lower(text or ""))
    if not found:
        return 0
    spans = [" ".join(found[i:i + shingle]) for i in range(max(1, len(found) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in spans]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_a_comparison_of_all_pairs(odd_docs):
    prints = [reference_print(text) for _, text, *_ in ROWS]
    group = list(range(len(ROWS)))
    for _ in ROWS:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4 and ROWS[i][0] is not None and ROWS[j][0] is not None:
                    group[i] = group[j] = min(group[i], group[j])
    expected = {ROWS[i][0]: (f"{prints[i]:016x}", min(ROWS[j][0] for j in range(len(ROWS)) if group[j] == group[i]))
                for i in range(len(ROWS)) if ROWS[i][0] is not None}
    found = simhash.near_duplicates(odd_docs).withColumn("hex", simhash.hex_fingerprint("fingerprint")).collect()
    assert len(found) == len(ROWS)
    assert {r.doc_id: (r.hex, r.component_id) for r in found if r.doc_id is not None} == expected


@pytest.mark.parametrize("bands, together, depth", [(1, 1, 12), (2, 1, 12), (4, 1, 12), (5, 1, 12), (5, 2, 12), (6, 2, 12), (6, 2, 1), (6, 2, 0)])
def test_tree_search_finds_every_close_pair(spark, bands, together, depth, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_SIZE", 100)
    monkeypatch.setattr(simhash, "MAX_DEPTH", depth)
    rng = np.random.default_rng(7)
    base = rng.integers(0, 1 << 63, 700, dtype=np.uint64)
    near = base[:300] ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (4, 300), dtype=np.uint64), axis=0)
    points = np.unique(np.concatenate([base, near]))
    rows = spark.createDataFrame([(i, int(p)) for i, p in enumerate(points.view(np.int64))], "id bigint, fingerprint bigint")
    found = {r.node: r.component for r in components.connected_components(simhash.links(rows, 4, bands, together)).collect()}
    root = simhash.forest_of_links(points, points, 4)
    assert [found.get(i, i) for i in range(len(points))] == root.tolist()
    assert (root != np.arange(len(points))).sum() >= 300


def test_comparisons_stay_few_as_fingerprints_grow():
    # Random fingerprints share the bits of two bands with few others.
    rng = np.random.default_rng(2)
    for n in (50_000, 400_000):
        points = rng.integers(0, 1 << 63, n, dtype=np.uint64)
        for mask in simhash.band_masks(6, 2)[:3]:
            runs = np.unique(points & mask, return_counts=True)[1]
            assert (runs * (runs - 1)).sum() / n < 1


def test_passages_match_a_count_of_all_windows(odd_docs, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK_CHARS", 20_000)
    monkeypatch.setattr(passages, "AUTOMATON_CHARS", 5_000)
    count = collections.Counter(tuple(w[i:i + 35]) for _, t, *_ in ROWS for w in [words(t)] for i in range(len(w) - 34))
    expected = []
    for doc_id, text, *_ in ROWS:
        found = words(text)
        gone = {k for i in range(len(found) - 34) if count[tuple(found[i:i + 35])] > 1 for k in range(i, i + 35)}
        expected.append((doc_id, len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone)))
    rows = [tuple(r) for r in passages.remove_repeated_passages(odd_docs, 35).collect()]
    assert sorted(rows, key=str) == sorted(expected, key=str)


def test_windows_that_share_half_a_hash_are_different():
    # Made-up hashes of 16 bytes in two blocks; the first two are equal in their first half only.
    mine, other, common = (bytes([7] * 8 + [last] * 8) for last in (1, 2, 0))
    sent = pd.DataFrame({"block": [0, 1], "hashes": [mine + common, other + common]})
    found = passages._recurring(sent, passages.LONG)
    assert found.to_dict("list") == {"block": [0, 1], "hashes": [common, common]}
    known = passages._sorted_set(found, passages.LONG)
    assert passages._isin(np.frombuffer(mine + common, dtype=passages.LONG), known).tolist() == [False, True]


def test_quality_measures(odd_docs):
    def measures(text):
        found, rows = words(text), [x for x in (text or "").split("\n") if words(x)]
        count = collections.Counter(tuple(found[i:i + 8]) for i in range(len(found) - 7))
        again = {k for i in range(len(found) - 7) if count[tuple(found[i:i + 8])] > 1 for k in range(i, i + 8)}
        return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(rows) - len(set(rows)),
                len(again), len(found) < 20 or 100 * len(again) > 30 * len(found))

    rows = quality.quality_rules(odd_docs).collect()
    found = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows]
    assert sorted(found, key=str) == sorted([(d, *measures(t)) for d, t, *_ in ROWS], key=str)
    assert not any(r.kept for r in rows if r.base_failed) and all(r.kept is not None for r in rows)


def test_documents_without_a_reference_are_judged_by_the_closest(spark):
    # Made-up texts: two languages, the second in one of 3,001 documents, and symbol noise.
    usual = lambda common, k: " ".join(f"{common[i % len(common)]} {chr(97 + i * k % 26)}{chr(97 + i * i % 23)}lo{'.' * (i % 9 == 0)}" for i in range(900))
    first, second = usual(["the", "of", "and", "to"], 3), usual(["y", "o", "wedi", "yn"], 5)
    noise = "&&& *** $$$ " * 40 + " ".join(f"<{i}>" for i in range(500))
    rows = [(i, "", "en") for i in range(2990)] + [(i, first, "en") for i in range(2990, 3000)]
    rows += [(3000, second, "cy"), (3001, first, None), (3002, second, None), (3003, noise, None), (3004, noise[:1500], "xx")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert {r.lang for r in quality.language_references(docs).collect()} == {"en", "cy", "xx"}
    found = {r.doc_id: r for r in quality.quality_rules(docs).where("doc_id >= 2999").collect()}
    assert {d: r.kept for d, r in found.items()} == {2999: True, 3000: True, 3001: True, 3002: True, 3003: False, 3004: False}
    assert not found[3003].base_failed and found[3003].class_distance > 0.2
    assert found[3001].word_distance == found[2999].word_distance and found[3002].word_distance == found[3000].word_distance


def test_equal_texts_have_equal_trees_and_edits_are_located(spark, odd_docs):
    prints = odd_docs.select(F.coalesce("text", F.lit("")).alias("text"), merkle.merkle_tree("text").alias("t"))
    rows = prints.select("text", merkle.fingerprint("t").alias("f"), merkle.likeness("t", "t").alias("same")).collect()
    assert len({r.f for r in rows}) == len({r.text for r in rows}) == len({(r.f, r.text) for r in rows})
    assert all(r.same == 1 for r in rows)
    pair = spark.createDataFrame([("One. Two. Three.\n\nFour. Five.", "One. Two! Three.\n\nFour. Five. Six.")], "a string, b string")
    row = pair.select(merkle.edited_paragraphs(merkle.merkle_tree("a"), merkle.merkle_tree("b")).alias("edits"),
                      merkle.likeness(merkle.merkle_tree("a"), merkle.merkle_tree("b")).alias("likeness")).first()
    assert [tuple(e) for e in row.edits] == [(0, 1), (1, 2)]
    assert row.likeness == pytest.approx(8 / 11)


def test_edits_are_located_after_insertions_and_deletions(spark):
    rng = np.random.default_rng(9)
    pairs = []
    for _ in range(60):  # made-up documents whose sections hold numbered sentences
        old = [[f" s{rng.integers(1 << 40)}." for _ in range(rng.integers(1, 5))] for _ in range(rng.integers(1, 6))]
        new = [list(s) for s in old if rng.random() > 0.2]
        for section in new:
            if len(section) > 1 and rng.random() < 0.4:
                section[rng.integers(len(section))] = f" changed{rng.integers(1 << 40)}."
            if rng.random() < 0.2:
                section.insert(rng.integers(len(section) + 1), f" added{rng.integers(1 << 40)}.")
        if rng.random() < 0.5:
            new.insert(rng.integers(len(new) + 1), [" a new section.", " with two parts."])
        pairs.append((old, new))

    def expected(a, b):
        out = []
        for i, section in enumerate(b):
            before = next((s for s in a if set(s) & set(section)), None)
            out += [(i, None)] if before is None else [(i, p) for p, x in enumerate(section) if x not in before]
        return out

    # The blank line after a section belongs to its last paragraph.
    for pair in pairs:
        for section in (s for sections in pair for s in sections):
            section[-1] += "\n\n"
    text = lambda sections: "".join("".join(s) for s in sections)
    rows = spark.createDataFrame([(i, text(a), text(b)) for i, (a, b) in enumerate(pairs)], "i int, a string, b string").select(
        "i", merkle.merkle_tree("a").alias("a"), merkle.merkle_tree("b").alias("b"))
    for row in rows.select("i", merkle.edited_paragraphs("a", "b").alias("new"), merkle.edited_paragraphs("b", "a").alias("gone")).collect():
        old, new = pairs[row.i]
        assert [tuple(e) for e in row.new] == expected(old, new)
        assert [tuple(e) for e in row.gone] == expected(new, old)


def test_every_row_is_edited_with_the_one_before(spark, workdir):
    # Made-up texts, some without a doc_id or with the same one.
    rows = [(None, "a" * 9), (None, "b" * 9), (4, "c" * 9), (4, "d" * 9), (4, "d" * 9), (7, "e" * 9)]
    spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1).write.parquet(f"{workdir}/documents.parquet")
    found = [(r.doc_id, r.edited_sha256) for r in queries.document_fingerprints(spark, workdir).collect()]
    expected = [(d, hashlib.sha256((t[:6] + rows[i - 1][1][:3]).encode()).hexdigest()) for i, (d, t) in enumerate(rows)]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_targets_share_all_words_below_the_cap(spark, odd_docs):
    sizes = {"a": 100, "b": 1000, "c": 5, None: 400}
    rows = spark.createDataFrame(list(sizes.items()), "source string, size bigint")
    found = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    # By weights 1, 2, 3, 1 c is capped at 15; the rest shares 1490 by 1, 2, 1, which caps a.
    assert found == {"a": pytest.approx(300), "b": pytest.approx(1190 * 2 / 3), "c": pytest.approx(15), None: pytest.approx(1190 / 3)}


def test_mix_comes_near_its_targets_and_repeats(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_SIZE", 16)
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").when(F.col("id") % 2 == 0, "small").alias("source"),
        F.repeat(F.lit("word "), (F.col("id") % 90).cast("int")).alias("text"))
    plan = mixing.mixing_plan(docs).cache()
    for row in plan.groupBy("source").agg(F.sum(F.expr("copies * size")).alias("taken"), F.first("target").alias("target")).collect():
        assert abs(row.taken - row.target) <= 90
    assert plan.agg(F.max("copies")).first()[0] <= 3
    again = mixing.mixing_plan(docs.repartition(7))
    assert plan.select("doc_id", "copies").exceptAll(again.select("doc_id", "copies")).isEmpty()
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == plan.agg(F.sum("copies")).first()[0]


def test_small_documents_make_up_for_a_dominant_one(spark):
    # Each source has one document with over half of its words.
    sizes = [(s, n) for s in ("a", "b", "c") for n in (3000, *range(40, 440, 20))]
    docs = spark.createDataFrame([(i, s, "word " * n) for i, (s, n) in enumerate(sizes)], "doc_id bigint, source string, text string")
    for seed in range(5):
        rows = mixing.mixing_plan(docs, seed=seed).collect()
        for source in "abc":
            own = [r for r in rows if r.source == source]
            assert sum(r.copies * r.size for r in own) == pytest.approx(own[0].target, rel=0.01)
            assert all(0 <= r.copies <= 3 for r in own)


def test_mix_of_odd_rows(odd_docs):
    assert mixing.mix_sources(odd_docs).select("doc_id").distinct().count() >= 4
    assert mixing.mixing_plan(odd_docs).count() == 13


def tokenizer():
    import os

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_ids_equal_those_of_whole_texts():
    import pyarrow as pa

    texts = ["a  b", "a \nb", " a", "a ", "", "x<|endoftext|> b", "y <|endoftext|>  z", "é  b\x1c c", "\n\n a  \n b",
             "don't 'll  s", "a\x1c b", "  ", "a.b, c., d*. e1! \nf.\n g's. \"h\". í, ...!", "a  b", " b, c"]
    found = tokens.BatchEncoder(tokens.tokenizer_json()).encode(pa.array([*texts, None]))
    expected = [[*tokenizer().encode(t, add_special_tokens=False).ids, 0] for t in [*texts, ""]]
    assert [np.frombuffer(x, dtype="<u4").tolist() for x in found] == expected


def expected_ids():
    return sorted((str(d), [*tokenizer().encode(t or "", add_special_tokens=False).ids, 0]) for d, t, *_ in ROWS)


def test_sequences_have_power_of_two_lengths_and_lose_nothing(odd_docs):
    rows = packing.pack(odd_docs, longest=256).collect()
    assert all(r.length.bit_count() == 1 and r.length <= 256 and len(r.tokens) == 4 * r.length for r in rows)
    assert len({r.sequence_id for r in rows}) == len(rows)
    texts = []
    for row in sorted(rows, key=lambda r: r.sequence_id):
        if row.start == 0:
            texts.append((str(row.doc_id), []))
        assert len(texts[-1][1]) == row.start
        texts[-1][1].extend(np.frombuffer(row.tokens, dtype="<u4").tolist())
    assert sorted(texts) == expected_ids()


def test_token_files_round_trip(spark, odd_docs, workdir):
    token_files.write_token_files(odd_docs, f"{workdir}/tokens")
    rows = token_files.read_token_files(spark, f"{workdir}/tokens").collect()
    assert sorted((str(r.doc_id), np.frombuffer(r.tokens, dtype="<u4").tolist()) for r in rows) == expected_ids()


def test_byte_lengths_of_large_ranks():
    ranks = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 0], dtype=np.uint32)
    control, data = token_files.encode_ranks(ranks, np.array([4, 4]))
    assert [len(c) for c in control] == [1, 1]
    assert [len(d) for d in data] == [1 + 1 + 2 + 2, 3 + 4 + 4 + 1]
    assert (token_files.decode_ranks(control[1], data[1]) == ranks[4:]).all()
    assert (token_files.decode_ranks(b"".join(control), b"".join(data)) == ranks).all()


def test_empty_table(spark, no_docs, workdir):
    token_files.write_token_files(no_docs, f"{workdir}/tokens")
    for found in (lines.drop_seen_lines(no_docs), simhash.near_duplicates(no_docs), passages.remove_repeated_passages(no_docs),
                  quality.quality_rules(no_docs), mixing.mix_sources(no_docs), packing.pack(no_docs),
                  token_files.read_token_files(spark, f"{workdir}/tokens")):
        assert found.count() == 0
