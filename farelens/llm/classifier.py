"""A quality score for documents, trained on labelled ones.

Each text is reduced to a few statistics: shares of character classes, of distinct
words, word runs and lines, and its size. Random Fourier features turn them into a
ridge regression that behaves like one with a Gaussian kernel. Its normal equations
are sums over rows, so partitions add up their own and only matrices of a fixed size
are combined, whatever the number of labelled documents.

Two models, each fitted on one half of the labelled rows, score the other half; isotonic
regression on those scores gives the calibration from raw scores to probabilities.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.common import checkpointed, utf8

FEATURES = 256
# Raw scores are counted in this many equal steps for the calibration.
SCORE_STEPS = 1000

# Classes of bytes: lower and upper case, digits, white space, common and other signs,
# and bytes of characters beyond ASCII.
_CLASSES = np.full(256, 5, dtype=np.uint8)
for _class, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t\n\x0b\x0c\r", b".,;:'\"()-?", (), range(128, 256))):
    _CLASSES[list(_bytes)] = _class


def statistics(text: bytes) -> np.ndarray:
    """Ten numbers between 0 and about 1 that describe a UTF-8 text; zeros if empty."""
    if not text:
        return np.zeros(10, dtype=np.float32)
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(words))
    classes = np.bincount(_CLASSES[np.frombuffer(text, dtype=np.uint8)], minlength=7)[[0, 1, 2, 4, 5, 6]] / len(text)
    runs = len(set(zip(words, words[1:], words[2:]))) / max(1, n - 2)
    return np.array([
        *np.sqrt(classes), min(1.0, runs), len(set(lines)) / len(lines),
        min(1.0, sum(map(len, words)) / n / 20), np.log1p(n) / 10,
    ], dtype=np.float32)


def _statistics_of(column: pa.Array) -> np.ndarray:
    return np.array([statistics(t) for t in utf8(column)], dtype=np.float32).reshape(-1, 10)


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, stats) for every row of docs."""

    def compute(batches):
        for batch in batches:
            stats = pa.array(list(_statistics_of(batch.column(1))), pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), stats], ["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(compute, "doc_id bigint, stats array<float>")


class QualityModel:
    """Random Fourier features, ridge weights and the calibration curve."""

    def __init__(self, seed: int = 0, width: float = 0.4):
        rng = np.random.default_rng(seed)
        self.directions = rng.normal(0, 1 / width, (10, FEATURES))
        self.phases = rng.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.raw, self.calibrated = np.array([0.0]), np.array([0.5])

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos(stats @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(stats), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        if not len(stats):
            return np.zeros(0)
        return np.interp(_clipped(self.features(stats) @ self.weights), self.raw, self.calibrated)

    def score_column(self, text: str) -> Column:
        """The score of a text column, from 0 to 1."""

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            return pd.Series(self.score(_statistics_of(pa.array(texts, pa.string(), from_pandas=True))))

        return score(F.col(text))

    def score_statistics(self, stats: DataFrame) -> DataFrame:
        """(doc_id, score) from the result of document_statistics."""

        def score(frames):
            for pdf in frames:
                if len(pdf):
                    yield pd.DataFrame({"doc_id": pdf["doc_id"], "score": self.score(np.stack(pdf["stats"]))})

        return stats.mapInPandas(score, "doc_id bigint, score double")


def _clipped(raw: np.ndarray) -> np.ndarray:
    return np.round(np.clip(raw, 0, 1) * SCORE_STEPS) / SCORE_STEPS


def ridge(sums: np.ndarray, penalty: float) -> np.ndarray:
    """Weights from the matrix of sums of products of (features, 1, label)."""
    a = sums[:-1, :-1] + penalty * np.eye(len(sums) - 1)
    return np.linalg.solve(a, sums[:-1, -1])


def isotonic(x: np.ndarray, ones: np.ndarray, n: np.ndarray):
    """The non-decreasing curve closest to ones / n at sorted points x: its corner
    points and their values."""
    blocks = []
    for at, k, m in zip(x.tolist(), ones.tolist(), n.tolist()):
        block = [k, m, at, at]
        while blocks and blocks[-1][0] * block[1] >= block[0] * blocks[-1][1]:
            k, m, first, _ = blocks.pop()
            block = [block[0] + k, block[1] + m, first, block[3]]
        blocks.append(block)
    points = np.array([at for b in blocks for at in (b[2], b[3])])
    return points, np.repeat([(b[0] + 0.5) / (b[1] + 1) for b in blocks], 2)


def train_quality_model(stats: DataFrame, labels: DataFrame, penalty: float = 0.1, seed: int = 0) -> QualityModel:
    """Fit a model on every row of `labels` (doc_id, label 0 or 1) that has statistics.

    Rows with a null label are left out. Without any labelled document every
    score is 0.5.
    """
    model = QualityModel(seed)
    rows = checkpointed(
        stats.join(labels.where("label IS NOT NULL").select(F.col("doc_id").cast("bigint"), F.col("label").cast("double")), "doc_id")
        .select("stats", "label", F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int").alias("half"))
    )
    size = FEATURES + 2

    def products(frames):
        sums = np.zeros((2, size, size))
        for pdf in frames:
            for half, part in pdf.groupby("half"):
                z = np.hstack([model.features(np.stack(part["stats"])), part[["label"]].to_numpy()])
                sums[half] += z.T @ z
        seen = [half for half in (0, 1) if sums[half].any()]
        if seen:
            yield pd.DataFrame({"half": seen, "sums": [sums[half].tobytes() for half in seen]})

    def add(pdf):
        return pd.DataFrame({"half": pdf["half"].iloc[:1], "sums": [sum(map(np.frombuffer, pdf["sums"])).tobytes()]})

    # Partial sums meet in groups of 64 partitions before the last addition.
    partial = rows.mapInPandas(products, "half int, sums binary").withColumn(
        "some", F.floor(F.spark_partition_id() / 64)
    )
    partial = partial.groupBy("half", "some").applyInPandas(add, "half int, sums binary")
    halves = [np.zeros((size, size)), np.zeros((size, size))]
    for row in partial.groupBy("half").applyInPandas(add, "half int, sums binary").collect():
        halves[row["half"]] = np.frombuffer(row["sums"]).reshape(size, size)
    if not (halves[0] + halves[1]).any():
        return model
    other_half = [ridge(halves[1], penalty), ridge(halves[0], penalty)]

    def unseen_scores(frames):
        for pdf in frames:
            for half, part in pdf.groupby("half"):
                raw = model.features(np.stack(part["stats"])) @ other_half[half]
                yield pd.DataFrame({"raw": _clipped(raw), "label": part["label"].to_numpy()})

    curve = rows.mapInPandas(unseen_scores, "raw double, label double").groupBy("raw").agg(
        F.sum("label").alias("ones"), F.count(F.lit(1)).alias("n")
    ).sort("raw").toPandas()
    model.weights = ridge(halves[0] + halves[1], penalty)
    model.raw, model.calibrated = isotonic(*(curve[c].to_numpy(dtype=float) for c in ("raw", "ones", "n")))
    return model
