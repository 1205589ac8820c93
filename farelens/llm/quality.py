"""Quality rules: how far a document is from the usual text of its language.

Two histograms of each document, of its classes of characters and of the commonest words
of its language, are compared with those of all documents in the language by
Jensen-Shannon distance. Shouting, tables, symbol noise and word lists are far off in
one or the other. Short documents have noisy histograms, so each test has a minimum
length, below which it passes.

Everything is built-in functions; a document is judged where it is read.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.common import SPACE

# Regular expressions for the classes of characters; all others are a further class.
CHARACTER_CLASSES = (r"\p{Ll}", r"\p{Lu}", r"\p{N}", r"\p{P}", r"\p{S}")


def let(value, body) -> Column:
    """body(value), with value computed once per row however often body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: str) -> Column:
    """The words of a text column; none for null."""
    return F.coalesce(F.array_remove(F.split(text, f"[{SPACE}]+"), ""), F.array().cast("array<string>"))


def class_counts(text: str) -> Column:
    """Characters of each class, and the others but white space."""
    counts = [F.length(F.regexp_replace(text, f"[^{c}]+", "")) for c in CHARACTER_CLASSES]
    return F.transform(F.array(*counts), lambda n: F.coalesce(n, F.lit(0)).cast("double"))


def repeated_words(words, window: int = 8) -> Column:
    """How many words lie in a window of `window` words (a power of two) that occurs at
    least twice in the array."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def joined(hashes, step):
        return let(hashes, lambda h: F.zip_with(h, F.slice(h, step + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))

    step = 1
    while step < window:  # the hash of twice as many words from two neighbouring hashes
        hashes = joined(hashes, step)
        step *= 2

    def covered(h):
        # Windows in order of hash: equal ones are neighbours.
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        again = let(placed, lambda s: F.sort_array(F.transform(F.filter(s, lambda e, i: (
            F.coalesce(F.get(s, i + 1)["hash"] == e["hash"], F.lit(False))
            | F.coalesce(F.get(s, i - 1)["hash"] == e["hash"], F.lit(False))
        )), lambda e: e["at"])))
        gaps = let(again, lambda p: F.zip_with(p, F.slice(p, 2, F.size(p)), lambda a, b: F.coalesce(F.least(b - a, F.lit(window)), F.lit(window))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    return let(F.slice(hashes, 1, F.greatest(F.size(words) - (window - 1), F.lit(0))), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def spaced(words) -> Column:
    """The words as one string, with a space on each side of every word."""
    return F.concat(F.lit(" "), F.array_join(words, "  "), F.lit(" "))


def common_word_counts(text, common) -> Column:
    """How often each of the `common` words occurs in a spaced text."""
    size = F.octet_length(text)
    return F.transform(common, lambda w: (
        (size - F.octet_length(F.replace(text, F.concat(F.lit(" "), w, F.lit(" ")), F.lit("")))) / (F.octet_length(w) + 2)))


def with_others(counts, n) -> Column:
    """counts and what they leave of n."""
    return F.concat(counts, F.array(n - F.aggregate(counts, F.lit(0.0), lambda total, x: total + x)))


def jensen_shannon(a, b) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two arrays of counts."""
    total = lambda x: F.greatest(F.aggregate(x, F.lit(0.0), lambda s, v: s + v), F.lit(1e-9))

    def divergence(p, q):
        term = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
        terms = F.zip_with(p, q, lambda x, y: (term(x, (x + y) / 2) + term(y, (x + y) / 2)) / 2)
        return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, v: s + v), F.lit(0.0)))

    shares = lambda x: let(x, lambda y: let(total(y), lambda n: F.transform(y, lambda v: v / n)))
    return let(shares(a), lambda p: let(shares(b), lambda q: divergence(p, q)))


def language_references(docs: DataFrame, prior_chars: int = 5000, common_words: int = 12) -> DataFrame:
    """(lang, common, word_counts, class_counts) over all documents of each language that
    has a word.

    The character classes of each language start from `prior_chars` characters with the
    shares of all documents. So the little text of a small language does not set its own
    standard, and its reference becomes its own as it grows. The common words come from a
    mergeable top-k sketch, so no task holds the vocabulary.
    """
    rows = docs.where("lang IS NOT NULL AND text IS NOT NULL").select(F.col("lang").cast("string").alias("lang"), "text")
    n = len(CHARACTER_CLASSES)
    classes = rows.select("lang", class_counts("text").alias("c")).groupBy("lang").agg(*[F.sum(F.col("c")[i]).alias(f"c{i}") for i in range(n)])
    # One row per language.
    everything = Window.partitionBy()
    total = sum(F.sum(f"c{i}").over(everything) for i in range(n))
    prior = [F.coalesce(F.try_divide(prior_chars * F.sum(f"c{i}").over(everything), total), F.lit(0.0)) for i in range(n)]
    classes = classes.select("lang", F.array(*[F.col(f"c{i}") + prior[i] for i in range(n)]).alias("class_counts"))
    counted = rows.select("lang", F.explode(words("text")).alias("word")).groupBy("lang").agg(
        F.expr(f"approx_top_k(word, {common_words}, 10000)").alias("top"), F.count(F.lit(1)).alias("n_words"))
    return classes.join(counted, "lang").select(
        "lang", F.col("top.item").alias("common"), "class_counts",
        with_others(F.col("top.count").cast("array<double>"), F.col("n_words")).alias("word_counts"))


def quality_rules(docs: DataFrame, references: DataFrame = None, max_class_distance: float = 0.2, max_word_distance: float = 0.3,
                  min_chars: int = 200, min_words: int = 40) -> DataFrame:
    """Measures and a verdict for every row of docs (doc_id, text, lang).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under 20 words, or over 30% of them in repeated windows), class_distance,
    word_distance and kept. A document whose language is null or has no reference is judged
    by the reference closest to it: the one with the smallest word_distance, then
    class_distance. A distance is null where the text is below the minimum length or there
    are no references at all; then its test passes. Null texts have no words.
    """
    known = (language_references(docs) if references is None else references).collect()
    value = lambda r: F.struct(*[F.array(*map(F.lit, r[c])).alias(c) for c in ("common", "class_counts", "word_counts")])
    usual = F.array(*map(value, known)).cast("array<struct<common:array<string>,class_counts:array<double>,word_counts:array<double>>>")
    if known:
        own = F.create_map(*[x for r in known for x in (F.lit(r["lang"]), value(r))])[F.col("lang").cast("string")]
        usual = F.when(own.isNotNull(), F.array(own)).otherwise(usual)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"), usual.alias("usual"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    classes = F.when(F.length("text") >= min_chars, class_counts("text"))

    def distances(text, n, classes, usual):
        counts = let(common_word_counts(text, usual["common"]), lambda c: with_others(c, n))
        return F.struct(
            F.when(n >= min_words, jensen_shannon(counts, usual["word_counts"])).alias("word_distance"),
            F.when(classes.isNotNull(), jensen_shannon(classes, usual["class_counts"])).alias("class_distance"),
        )

    measured = let(words("text"), lambda w: let(spaced(w), lambda s: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.when(F.size(w) > 0, F.length(s) - 2 * F.size(w)).otherwise(0).cast("bigint").alias("word_chars"),
        repeated_words(w).cast("bigint").alias("n_repeat_words"),
        let(classes, lambda c: F.array_min(F.transform("usual", lambda u: distances(s, F.size(w), c, u)))).alias("closest"),
    )))
    rows = rows.select(
        "doc_id", measured.alias("m"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
    )
    rows = rows.select(
        "doc_id", "m.n_words", "m.word_chars", "n_symbols", "n_dup_lines", "m.n_repeat_words",
        ((F.col("m.n_words") < 20) | (100 * F.col("m.n_repeat_words") > 30 * F.col("m.n_words"))).alias("base_failed"),
        "m.closest.class_distance", "m.closest.word_distance",
    )
    usual = (F.coalesce("class_distance", F.lit(0.0)) <= max_class_distance) & (F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance)
    return rows.withColumn("kept", ~F.col("base_failed") & usual)
