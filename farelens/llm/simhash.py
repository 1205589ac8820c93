"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint is 64 bits; two documents are near-duplicates when few bits differ.
The search for all close pairs is exact:

  * The 64 bits are cut into bands. Of two fingerprints within `max_distance` bits of each
    other, some choice of `together` bands differs in few bits or none: with 4 bits in 6
    bands, two bands are equal. So each choice of bands is searched alone, with that
    smaller radius.
  * Each choice has a vantage-point tree. A node holds a vantage fingerprint and a
    median distance; fingerprints nearer than the median live on its left, the
    others on its right. The leaves are shards, each compared in one task.
  * By the triangle inequality, a fingerprint can have partners across a node's
    boundary only if its own distance is within the radius of it. Only those
    visit the other side as guests; with radius 0 there are none.

Equal fingerprints are collapsed before the search, and each shard returns a
spanning forest of its links instead of all pairs, so large groups of copies stay
linear in size.
"""

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.common import checkpointed, utf8
from farelens.operators.components import connected_components

BITS = 64
# Fingerprints that the trees are built from, their greatest depth, and about how many
# fingerprints a shard holds.
TREE_SAMPLE = 100_000
MAX_DEPTH = 12
SHARD_SIZE = 1 << 14


def simhash(text: bytes, shingle: int) -> int:
    """The fingerprint of a UTF-8 text: a bit is set if it is set in over half of
    the XXH64 hashes (seed 42) of the lower-cased word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle + 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle, len(words)) - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), dtype=np.uint64, count=last)
    set_in = np.zeros(BITS, dtype=np.int64)
    for i in range(0, last, 1 << 16):
        block = hashes[i:i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_in > last).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fingerprint bigint) for every row; a text without words, or null, gives 0."""

    def compute(batches):
        for batch in batches:
            found = [simhash(t, shingle) for t in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(compute, "doc_id bigint, fingerprint bigint")


def band_masks(bands: int, together: int) -> np.ndarray:
    """The bits of every choice of `together` out of `bands` bands."""
    edges = [BITS * i // bands for i in range(bands + 1)]
    own = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return np.array([sum(some) for some in combinations(own, together)], dtype=np.uint64)


def band_radius(max_distance: int, bands: int, together: int) -> int:
    """The bits that may differ in the `together` bands with the fewest, at worst."""
    each, rest = divmod(max_distance, bands)
    return together * each + max(0, together - (bands - rest))


def build_tree(sample: np.ndarray, depth: int, seed: int = 0):
    """Vantage fingerprints and median distances of a complete binary tree, in
    heap order (the children of node i are 2i + 1 and 2i + 2)."""
    rng = np.random.default_rng(seed)
    vantages = np.zeros((1 << depth) - 1, dtype=np.uint64)
    medians = np.full(len(vantages), BITS, dtype=np.int64)
    groups = {0: sample}
    for node in range(len(vantages)):
        group = groups.pop(node)
        if len(group):
            # Of a few candidates, the one that spreads the distances most.
            tried = [(d.std(), v, d) for v in rng.choice(group, 8)
                     for d in [np.bitwise_count(group ^ v).astype(np.int64)]]
            _, vantages[node], distance = max(tried, key=lambda t: t[0])
            medians[node] = int(np.median(distance))
            near = distance <= medians[node]
        else:
            near = np.zeros(0, dtype=bool)
        groups[2 * node + 1], groups[2 * node + 2] = group[near], group[~near]
    return vantages, medians


def route(points: np.ndarray, vantages: np.ndarray, medians: np.ndarray, depth: int, radius: int):
    """Where points go in a tree: arrays (index of the point, leaf, guest).

    Each point lives in one leaf. A point on the near side of a boundary also
    visits the far side, as a guest, if a partner within `radius` may live
    there; so of any two close points one meets the other at home.
    """
    who, node, guest = np.arange(len(points)), np.zeros(len(points), dtype=np.int64), np.zeros(len(points), dtype=bool)
    for _ in range(depth):
        distance = np.bitwise_count(points[who] ^ vantages[node]).astype(np.int64)
        median = medians[node]
        near = np.where(guest, distance - radius <= median, distance <= median)
        far = np.where(guest, distance + radius > median, distance > median)
        crosses = ~guest & near & (distance + radius > median)
        who = np.concatenate((who[near], who[far], who[crosses]))
        node = np.concatenate((2 * node[near] + 1, 2 * node[far] + 2, 2 * node[crosses] + 2))
        guest = np.concatenate((guest[near], guest[far], np.ones(crosses.sum(), dtype=bool)))
    return who, node - ((1 << depth) - 1), guest


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Add links between points a and b to a forest in which every point knows its root."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root[:] = root[root]


def forest_of_links(homes: np.ndarray, points: np.ndarray, max_distance: int) -> np.ndarray:
    """For each point, the index of a linked point that stands for its group.
    `homes` are the first of `points`; links join a home and any point."""
    root = np.arange(len(points))
    step = max(1, (1 << 22) // max(1, len(homes)))
    for i in range(0, len(points), step):
        a, b = np.nonzero(np.bitwise_count(points[i:i + step, None] ^ homes) <= max_distance)
        _join(root, a + i, b)
    return root


def forest_within_runs(points: np.ndarray, keys: np.ndarray, max_distance: int) -> np.ndarray:
    """As forest_of_links, but only points with equal keys are compared. They must lie side
    by side."""
    root, ends = np.arange(len(points)), np.searchsorted(keys, keys, side="right")
    ahead, at = 1, np.arange(len(points))
    while len(at):
        at = at[at + ahead < ends[at]]
        near = at[np.bitwise_count(points[at] ^ points[at + ahead]) <= max_distance]
        _join(root, near, near + ahead)
        ahead += 1
    return root


def links(distinct: DataFrame, max_distance: int, bands: int, together: int) -> DataFrame:
    """Links (a, b) between the ids of fingerprints at most `max_distance` bits
    apart: enough of them to connect all that are connected. `distinct` has
    one row (id, fingerprint) per fingerprint."""
    n = distinct.count()
    depth = min(MAX_DEPTH, max(0, int(np.ceil(np.log2(max(1, n) / SHARD_SIZE)))))
    # The trees are built from a sample of fixed size; every fingerprint is then routed.
    chosen = distinct.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < int(min(1.0, TREE_SAMPLE / max(1, n)) * (1 << 30)))
    sample = chosen.select("fingerprint").toPandas()["fingerprint"].to_numpy(dtype=np.int64).view(np.uint64)
    masks, radius = band_masks(bands, together), band_radius(max_distance, bands, together)
    trees = distinct.sparkSession.sparkContext.broadcast([build_tree(np.sort(sample & m), depth) for m in masks])
    # With radius 0, partners are equal in their bands. So a leaf that is too large for one
    # task is split by a hash of those bits, and only equal ones are compared.
    splits = max(1, -(-n // (SHARD_SIZE << depth))) if radius == 0 else 1

    def shards(frames):
        for pdf in frames:
            points = pdf["fingerprint"].to_numpy(dtype=np.int64).view(np.uint64)
            for choice, (mask, tree) in enumerate(zip(masks, trees.value)):
                who, leaf, guest = route(points & mask, *tree, depth, radius)
                part = (((points[who] & mask) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(splits)
                yield pd.DataFrame({
                    "shard": ((choice << depth) + leaf) * splits + part.astype(np.int64), "choice": np.int32(choice), "guest": guest,
                    "id": pdf["id"].to_numpy()[who], "fingerprint": pdf["fingerprint"].to_numpy()[who],
                })

    def search(pdf):
        points = pdf["fingerprint"].to_numpy(dtype=np.int64).view(np.uint64)
        keys = points & masks[pdf["choice"].iloc[0]]
        order = np.lexsort((pdf["id"], keys)) if radius == 0 else np.lexsort((pdf["id"], pdf["guest"]))
        points, keys, ids = points[order], keys[order], pdf["id"].to_numpy()[order]
        if radius == 0:
            root = forest_within_runs(points, keys, max_distance)
        else:
            root = forest_of_links(points[: int((~pdf["guest"]).sum())], points, max_distance)
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})

    return (
        distinct.mapInPandas(shards, "shard bigint, choice int, guest boolean, id bigint, fingerprint bigint")
        .groupBy("shard").applyInPandas(search, "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4, bands: int = 6, together: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of docs.

    component_id is the smallest doc_id reachable over links of at most
    `max_distance` differing bits, the document's own included. Texts without
    words (null, empty or white space) share fingerprint 0 and are linked like
    any other; rows that repeat a doc_id stay and are linked by their texts.
    Rows without a doc_id take part in no link but that of their own fingerprint.
    An empty table gives an empty result.
    """
    prints = checkpointed(fingerprints(docs, shingle))
    distinct = prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    # A doc_id on two rows with different texts ties their fingerprints together,
    # since links are between ids.
    found = connected_components(links(distinct, max_distance, bands, together))
    groups = distinct.join(found, distinct["id"] == found["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def hex_fingerprint(column: str) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(column), 16, "0"))
