"""Language identification with character models, one per language.

Each language has an interpolated Kneser-Ney model of the letters of its words. The
models share sorted arrays of n-gram hashes, with a column of log probabilities per
language, so one lookup serves all languages. The language with the lowest
cross-entropy per character wins; a text is rejected if even that is higher than
nearly all training texts of the language reach.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 4
UNKNOWN = "und"
_DISCOUNT = 0.75
# Languages that share tables. Each n-gram takes a cell per language of its table, so with
# tables of bounded width memory grows with the number of languages, not with its square.
TABLE_LANGUAGES = 16


def ngram_hashes(codes: np.ndarray, at: np.ndarray) -> list:
    """Hashes of the 1 to ORDER characters that end at positions `at` of codes."""
    value, out = np.zeros(len(at), dtype=np.uint64), []
    for n in range(ORDER):
        value = (value ^ (codes[at - n].astype(np.uint64) + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
        out.append(value)
    return out


class _Table:
    """The models of a few languages. For each order n, `keys[n]` are sorted n-gram hashes and `logs[n]` their log
    probabilities per language. `context_keys` and `context_logs` hold the weight that
    a context leaves to the next lower order, for n-grams that no language has."""

    def __init__(self, grams: pd.DataFrame, n_characters: int):
        """n_characters: how many different characters there are in all languages."""
        self.languages = sorted(grams["lang"].unique())
        counts = {}
        for lang, own in grams.groupby("lang"):
            counts[lang] = [own.set_index("gram")["uses"].astype(float)]
            for _ in range(ORDER - 1):  # lower orders count in how many ways an n-gram goes on to the left
                longer = counts[lang][0]
                counts[lang].insert(0, pd.Series(1.0, longer.index).groupby(longer.index.str[1:]).sum())
        self.keys, self.logs, self.context_keys, self.context_logs = [], [], [], []
        lower_index, lower = None, None
        for n in range(ORDER):
            index = pd.Index(sorted(set().union(*(c[n].index for c in counts.values()))))
            contexts = pd.Index(index.str[:-1].unique())
            chances, left = np.zeros((len(index), len(counts))), np.ones((len(contexts), len(counts)))
            below = lower[lower_index.get_indexer(index.str[1:])] if n else np.full(chances.shape, 1 / (n_characters + 1))
            for k, lang in enumerate(self.languages):
                own = counts[lang][n]
                by_context = own.groupby(own.index.str[:-1])
                total, kinds = by_context.sum(), by_context.size()
                left[contexts.get_indexer(total.index), k] = _DISCOUNT * kinds / total
                discounted = (own - _DISCOUNT) / total.reindex(own.index.str[:-1]).to_numpy()
                chances[index.get_indexer(own.index), k] = discounted
            chances += left[contexts.get_indexer(index.str[:-1])] * below
            lower_index, lower = index, chances
            self._store(self.keys, self.logs, index, chances, n + 1)
            self._store(self.context_keys, self.context_logs, contexts, left, n)
        # A character that no language has seen shares what the single characters leave.
        self.floor = self.context_logs[0][0] - np.log(n_characters + 1)

    @staticmethod
    def _store(keys: list, logs: list, index: pd.Index, values: np.ndarray, n: int):
        codes = np.frombuffer("".join(index).encode("utf-32-le"), dtype="<u4")
        padded = np.concatenate((np.zeros(ORDER, dtype="<u4"), codes))
        ends = ORDER - 1 + n * np.arange(1, len(index) + 1)
        hashes = ngram_hashes(padded, ends)[n - 1] if n else np.zeros(len(index), dtype=np.uint64)
        order = np.argsort(hashes)
        keys.append(hashes[order])
        logs.append(np.log(values[order]).astype(np.float32))

    def word_costs(self, words: list) -> np.ndarray:
        """For each word (letters only), its cost in nats under each language, and in the
        last column its number of characters, the boundary after it included."""
        gap = " " * (ORDER - 1)
        codes = np.frombuffer((gap + gap.join(words) + " ").encode("utf-32-le"), dtype="<u4")
        letter = codes != ord(" ")
        after_letter = np.concatenate(([False], letter[:-1]))
        at = np.flatnonzero(letter | after_letter)
        word = np.cumsum(letter & ~after_letter)[at] - 1
        hashes = ngram_hashes(codes, at)
        logs = np.zeros((len(at), len(self.languages)), dtype=np.float32)
        rest = np.arange(len(at))
        for n in range(ORDER - 1, -1, -1):
            place, hit = _lookup(self.keys[n], hashes[n][rest])
            logs[rest[hit]] += self.logs[n][place[hit]]
            rest = rest[~hit]
            if n:  # the context of the n-gram is what ends one character earlier
                place, hit = _lookup(self.context_keys[n], ngram_hashes(codes, at[rest] - 1)[n - 1])
                logs[rest[hit]] += self.context_logs[n][place[hit]]
        logs[rest] += self.floor
        totals = [np.bincount(word, -logs[:, k], len(words)) for k in range(len(self.languages))]
        return np.stack([*totals, np.bincount(word, minlength=len(words))], axis=1)


class LanguageModels:
    """The models of all languages, and the rejection limit of each."""

    def __init__(self, grams: pd.DataFrame):
        """grams: lang, gram (ORDER characters, spaces as word boundaries) and uses."""
        self.languages = sorted(grams["lang"].unique())
        self.limits = {lang: np.inf for lang in self.languages}
        self.sharpness = 1.0
        n_characters = grams["gram"].str[-1].nunique()
        self.tables = [_Table(grams[grams["lang"].isin(self.languages[i:i + TABLE_LANGUAGES])], n_characters)
                       for i in range(0, len(self.languages), TABLE_LANGUAGES)]

    def word_costs(self, words: list) -> np.ndarray:
        """As for one table, with the languages of all."""
        costs = [table.word_costs(words) for table in self.tables]
        return np.concatenate([*(c[:, :-1] for c in costs), costs[0][:, -1:]], axis=1)

    def text_costs(self, texts: pa.Array):
        """Per text, the cross-entropy per character under each language (nats), and its
        number of characters; 0 if it has no letter."""
        some = [self._some_costs(texts.slice(i, 1000)) for i in range(0, len(texts), 1000)]
        costs = np.concatenate([np.zeros((0, len(self.languages) + 1)), *some])
        return costs[:, :-1] / np.maximum(costs[:, -1:], 1), costs[:, -1]

    def _some_costs(self, texts: pa.Array) -> np.ndarray:
        letters = pc.replace_substring_regex(pc.utf8_lower(texts.fill_null("")), r"\PL+", " ")
        split = pc.split_pattern(letters, " ")
        text, words = pc.list_parent_indices(split), split.flatten()
        some = pc.not_equal(words, "")
        text, words = text.filter(some).to_numpy(), words.filter(some).dictionary_encode()
        if not len(words):
            return np.zeros((len(texts), len(self.languages) + 1))
        costs, word = self.word_costs(words.dictionary.to_pylist()), words.indices.to_numpy()
        return np.stack([np.bincount(text, c[word], len(texts)) for c in costs.T], axis=1)


def _lookup(keys: np.ndarray, wanted: np.ndarray):
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def train_language_models(docs: DataFrame, per_language: int = 1000, accepted: float = 0.999,
                          certain: float = 0.95) -> LanguageModels:
    """Learn from the `text` and `lang` of docs, or return None if no row has both.

    Every language with a letter to learn from gets a model, fitted on a bounded sample:
    about `per_language` whole documents, or all if there are fewer. Only its counts of
    character n-grams come to the driver. `accepted` is the share of a
    language's sample that its rejection limit lets through. Scores are calibrated on the
    sample too: in each language, that share `certain` of its texts scores at least `certain`
    against the closest other language.
    """
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])[F.col("lang")]
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    words = sample.select("lang", F.explode(F.split(F.regexp_replace(F.lower("text"), r"\P{L}+", " "), " ")).alias("word"))
    words = words.where("word != ''").groupBy("lang", "word").count()
    padded = F.concat(F.lit(" " * (ORDER - 1)), "word", F.lit(" "))
    grams = words.select("lang", "count", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("word") + 1), lambda i: F.substring(padded, i, F.lit(ORDER)))).alias("gram"))
    grams = grams.groupBy("lang", "gram").agg(F.sum("count").alias("uses")).toPandas()
    if grams.empty:
        return None
    models = LanguageModels(grams)

    def own_costs(batches):
        for batch in batches:
            costs, size = models.text_costs(batch.column(0))
            place = np.array([models.languages.index(x) if x in models.languages else -1 for x in batch.column(1).to_pylist()], dtype=int)
            some = (size > 0) & (place >= 0)
            costs, size, place = costs[some], size[some], place[some]
            own = costs[np.arange(len(place)), place]
            costs[np.arange(len(place)), place] = np.inf
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).filter(pa.array(some)), pa.array(own), pa.array((costs.min(axis=1, initial=np.inf) - own) * np.sqrt(size))],
                ["lang", "cost", "lead"])

    found = sample.select("text", "lang").mapInArrow(own_costs, "lang string, cost double, lead double").groupBy("lang").agg(
        F.percentile_approx("cost", accepted, 10_000).alias("limit"), F.percentile_approx("lead", 1 - certain, 10_000).alias("lead")).collect()
    models.limits.update({r["lang"]: r["limit"] for r in found})
    least = min((r["lead"] for r in found if 0 < r["lead"] < np.inf), default=None)
    if least is not None:
        models.sharpness = np.log(certain / (1 - certain)) / least
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) for every row of docs.

    score is how sure the language is among all, from 0 to 1, as calibrated in training. accepted is false if the
    text fits its best language worse than the rejection limit. Texts that are
    null or hold no letter, and all texts if models is None, get 'und', 0 and false.
    """

    def identify(batches):
        for batch in batches:
            if models is None:
                best, score, accepted = [UNKNOWN] * len(batch), np.zeros(len(batch)), np.zeros(len(batch), dtype=bool)
            else:
                costs, size = models.text_costs(batch.column(1))
                place, least = costs.argmin(axis=1), costs.min(axis=1)
                # How far the best language leads; a lead over more characters says more.
                weight = np.exp((least[:, None] - costs) * models.sharpness * np.sqrt(size)[:, None])
                names, limits = np.array([*models.languages, UNKNOWN], dtype=object), np.array([models.limits[x] for x in models.languages])
                best = names[np.where(size > 0, place, -1)]
                score, accepted = np.where(size > 0, 1 / weight.sum(axis=1), 0), (size > 0) & (least <= limits[place])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(best, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())],
                ["doc_id", "lang_pred", "score", "accepted"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        identify, "doc_id bigint, lang_pred string, score double, accepted boolean")
