"""Mixing sources to target word shares by repeating or leaving out documents.

Each source gets a target number of words. All its documents start with the same
expected number of copies, target / source size. The whole part is certain; the
fractions are settled by pivotal rounding: two documents with open fractions
exchange expected words at random until one of the fractions is 0 or 1, and the
one still open meets the next document. No words are lost or gained on the way.
As small documents settle first, a large one would be open in the end, and rounding it
could miss the target by half its words. So it is settled at random too, and smaller
documents make up for it with a copy more or less.

Documents are dealt into groups of bounded size, so that a source with a third of
the corpus is spread over many tasks. Each group ends with at most one open
document; these meet in groups again, level by level, until one per source is left.
"""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.common import SPACE, checkpointed

# Documents, or open documents of the level below, that one group settles.
GROUP_SIZE = 4096
# Orders tried in which small documents make up for a large one.
_ORDERS = 8

_ROUNDED = "doc_id bigint, source string, size bigint, leaf bigint, copies int, fraction double"


def word_count(text: str):
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights=(1, 2, 3), max_repeat: int = 3) -> DataFrame:
    """(source, source_size, n_docs, target) from rows (source, size).

    Sources in code-point order, null last, take `weights` in turn and share the
    words of all sources by them. No target exceeds max_repeat times its source's
    size; what is above goes to the others by weight, until none is above.

    In order of size per weight, a source is capped exactly if its cap is below
    its share of what the sources before it leave over. This is worked out in one
    task on one row per source.
    """
    everything = Window.partitionBy()
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    rows = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1)).withColumn(
        "cap", max_repeat * F.col("source_size")
    )
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    left_words = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    rows = rows.withColumn("capped", F.col("cap") * left_weight <= F.col("weight") * left_words)
    free = ~F.col("capped")
    level = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum(F.when(F.col("capped"), F.col("cap"))).over(everything), F.lit(0))
    ) / F.sum(F.when(free, F.col("weight"))).over(everything)
    return rows.select(
        "source", "source_size", "n_docs",
        F.when(F.col("capped"), F.col("cap").cast("double")).otherwise(F.col("weight") * level).alias("target"),
    )


def _pair_up(size: list, fraction: list, copies: list, draws: list):
    """Settle documents two by two, each for a whole number of copies. Returns the one that
    stays open, or None."""
    j = None
    for i, draw in enumerate(draws):
        if not 0 < fraction[i] < 1:
            continue
        if j is None:
            j = i
            continue
        # Words that can move from j to i, or from i to j, until one is settled.
        to_i = min(size[j] * fraction[j], size[i] * (1 - fraction[i]))
        to_j = min(size[i] * fraction[i], size[j] * (1 - fraction[j]))
        giver, taker, moved = (j, i, to_i) if draw * (to_i + to_j) < to_j else (i, j, to_j)
        emptied = size[giver] * fraction[giver] <= size[taker] * (1 - fraction[taker])
        fraction[giver] -= moved / size[giver]
        fraction[taker] += moved / size[taker]
        settled = giver if emptied else taker
        fraction[settled], copies[settled] = 0.0, copies[settled] + (not emptied)
        j = taker if emptied else giver
        if not 1e-12 < fraction[j] < 1 - 1e-12:
            fraction[j], copies[j] = 0.0, copies[j] + round(fraction[j])
            j = None
    return j


def _spread(words: float, size: list, copies: list, order: list, max_repeat: int):
    """Give `words` more (or, if negative, less) to documents in whole copies, one each in
    turn. Returns the copies and the words that are left."""
    copies, step, moved = list(copies), 1 if words > 0 else -1, True
    while moved:
        moved = False
        for i in order:
            if size[i] <= abs(words) and 0 <= copies[i] + step <= max_repeat:
                copies[i] += step
                words -= step * size[i]
                moved = True
    return copies, words


def _settle(pdf: pd.DataFrame, seed: int, level: int, last: bool, max_repeat: int) -> pd.DataFrame:
    """Pivotal rounding of one group. At most one row keeps a fraction, of a small document
    if the others can make up for the large ones. On the last level none does."""
    pdf = pdf.sort_values(["size", "doc_id"], ascending=[False, True], ignore_index=True)
    rng = np.random.default_rng([seed, level, int(pdf["leaf"].iloc[0]), int(pdf["size"].sum())])
    size, fraction, copies = (pdf[c].tolist() for c in ("size", "fraction", "copies"))
    j = _pair_up(size, fraction, copies, rng.random(len(pdf)).tolist())
    if j is not None:
        orders = [[i for i in rng.permutation(len(pdf)).tolist() if i != j] for _ in range(_ORDERS)]
        up = int(rng.random() < fraction[j])
        ways = []
        for taken in (up, 1 - up):
            # Of a few orders, the one that leaves the fewest words.
            spread = [_spread(size[j] * (fraction[j] - taken), size, copies, order, max_repeat) for order in orders]
            found, words = min(spread, key=lambda s: abs(s[1]))
            found[j] += taken
            room = [i for i in orders[0] if (found[i] < max_repeat if words > 0 else found[i] > 0) and size[i] > abs(words)]
            ways.append((not room and abs(words) > 0, abs(words), len(ways), found, words, room))
            if room or not words:
                break
        stuck, _, _, found, words, room = min(ways)
        if last or not stuck:
            copies, fraction[j] = found, 0.0
        if room and not stuck:  # the smallest document that can hold the rest
            i = min(room, key=lambda i: (size[i], i))
            copies[i], fraction[i] = copies[i] - (words < 0), words / size[i] % 1
            if last:
                copies[i], fraction[i] = copies[i] + (fraction[i] >= 0.5), 0.0
    return pdf.assign(copies=pd.array(copies, dtype="int32"), fraction=fraction)


def mixing_plan(docs: DataFrame, size=None, weights=(1, 2, 3), max_repeat: int = 3, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: one row per doc_id and source with
    doc_id, source, size, source_size, target (its source's) and copies.

    `size` is a column expression, by default the number of words of `text`. No
    document is taken more than max_repeat times. Rows that share doc_id and
    source are taken together. Documents without words add nothing to any source;
    they are taken once. Runs with the same seed and documents agree.
    """
    sizes = checkpointed(
        docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"),
                    (word_count("text") if size is None else size).alias("size"))
        .groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    )
    targets = checkpointed(source_targets(sizes, weights, max_repeat))
    planned = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        sizes["*"], "source_size", "target", "n_docs", F.try_divide("target", "source_size").alias("rate")
    )
    leaves = F.ceil(F.col("n_docs") / GROUP_SIZE)
    open_ = planned.where("size > 0").select(
        "doc_id", "source", "size", F.pmod(F.xxhash64("doc_id"), leaves).alias("leaf"),
        F.floor("rate").cast("int").alias("copies"), (F.col("rate") - F.floor("rate")).alias("fraction"),
    )
    groups = (targets.agg(F.max("n_docs")).first()[0] or 0) // GROUP_SIZE + 1
    settled, level = None, 0
    while True:
        last = groups == 1
        settle = partial(_settle, seed=seed, level=level, last=last, max_repeat=max_repeat)
        rounded = checkpointed(
            open_.groupBy("source", "leaf").applyInPandas(lambda pdf: settle(pdf), _ROUNDED)
        )
        done = rounded.where("fraction = 0").select("doc_id", "source", "copies")
        settled = done if settled is None else settled.union(done)
        if last:
            break
        open_ = rounded.where("fraction > 0").withColumn("leaf", F.floor(F.col("leaf") / GROUP_SIZE))
        groups, level = (groups - 1) // GROUP_SIZE + 1, level + 1
    settled = settled.select(F.col("doc_id").alias("settled_id"), F.col("source").alias("settled_source"), "copies")
    return planned.join(
        settled,
        planned["doc_id"].eqNullSafe(settled["settled_id"]) & planned["source"].eqNullSafe(settled["settled_source"]),
        "left",
    ).select(
        "doc_id", "source", "size", "source_size", "target",
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """docs as the mix takes them: each row as many times as mixing_plan says, with
    all its columns."""
    plan = mixing_plan(docs, **options).where("copies > 0").select(
        F.col("doc_id").alias("plan_id"), F.col("source").alias("plan_source"), "copies"
    )
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(
        plan,
        F.col("row.doc_id").cast("bigint").eqNullSafe(F.col("plan_id"))
        & F.col("row.source").cast("string").eqNullSafe(F.col("plan_source")),
    ).select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
