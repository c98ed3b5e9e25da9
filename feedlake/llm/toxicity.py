"""Scoring texts for toxicity with a small convolutional network.

A word's embedding is the sum of hashed vectors of the word and of its first letters, so
inflected forms share a part. Filters over one, two and three words slide over the whole
text; the largest response of each filter feeds a logistic output. The network is trained
in numpy on a bounded, balanced sample of labelled texts, and a threshold is calibrated
for each language on labelled texts that training has not seen. The language is told from
the text itself by its function words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.store import shared, table

find_words = re.compile(r"\w+").findall
BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 17, 12, 6, (1, 2, 3)
# Common words that tell a text's language; the last class is for texts with none of them.
FUNCTION_WORDS = {
    "en": {"the", "and", "of", "that", "is", "was", "for", "with", "this"},
    "de": {"der", "die", "und", "das", "nicht", "ist", "ein", "mit", "von"},
    "fr": {"le", "les", "des", "et", "dans", "pour", "une", "est", "qui"},
    "es": {"el", "los", "las", "del", "por", "para", "como", "con", "su"},
}
#: Labelled texts of each class that training reads at most.
TRAINED = 3000


def features(word: str) -> tuple[int, int, int]:
    """Hash buckets of the word, its first four and its first five letters; bucket 0 is padding."""
    return tuple(1 + zlib.crc32(x.encode("utf-8", "replace")) % (BUCKETS - 1) for x in (word, f"{word[:4]}-", f"{word[:5]}--"))


class Texts:
    """Words of texts as numbers into the distinct words' feature table; two paddings follow each text."""

    def __init__(self, texts: list[str]):
        numbers: dict[str, int] = {"": 0}
        flat, self.bounds = [], [0]
        for text in texts:
            flat += [numbers.setdefault(w, len(numbers)) for w in find_words((text or "").lower())] or [0]
            flat += (0, 0)
            self.bounds.append(len(flat))
        self.words = np.array(flat, np.int64)
        self.table = np.array([features(w) if w else (0, 0, 0) for w in numbers], np.int64)
        counts = [np.add.reduceat(np.fromiter((w in own for w in numbers), np.int64, len(numbers))[self.words], self.bounds[:-1])
                  for own in FUNCTION_WORDS.values()]
        most = np.argmax(counts, axis=0)
        self.language = np.where(np.max(counts, axis=0) > 0, most, len(FUNCTION_WORDS))


class Network:
    def __init__(self, texts: Texts, labels: np.ndarray, epochs: int = 6, rate: float = 0.02):
        rng = np.random.default_rng(5)
        self.embedding = rng.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32)
        self.filters = [rng.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out, self.bias = np.full(len(WIDTHS) * FILTERS, 0.1, np.float32), np.float32(-1)
        # The first coordinate starts as how much more often toxic texts hold the feature, in standard errors.
        seen = np.zeros((2, BUCKETS))
        for i, y in enumerate(labels):
            seen[y, np.unique(texts.table[texts.words[texts.bounds[i]:texts.bounds[i + 1]]])] += 1
        share = [(seen[y] + 0.5) / (np.sum(labels == y) + 1) for y in (0, 1)]
        error = np.sqrt(1 / (seen[0] + 0.5) + 1 / (seen[1] + 0.5))
        self.embedding[:, 0] = np.clip(np.log(share[1] / share[0]) / error / 3, -1, 3)
        self.embedding[0] = 0
        for f in self.filters:
            f[:, 0, :] = np.abs(f[:, 0, :]) + 0.3
        for _ in range(epochs):
            for i in rng.permutation(len(labels)):
                self._learn(texts, i, labels[i], rate)

    def _learn(self, texts: Texts, i: int, label: int, rate: float) -> None:
        words = texts.table[texts.words[texts.bounds[i]:texts.bounds[i + 1]]]
        vectors = self.embedding[words].sum(axis=1)
        pooled, at = [], []
        for f in self.filters:
            n = len(vectors) - 2
            response = sum(vectors[j:j + n] @ f[j] for j in range(len(f)))
            best = response.argmax(axis=0)
            at.append(best)
            pooled.append(response[best, range(FILTERS)])
        x = np.maximum(np.concatenate(pooled), 0)
        step = rate * (label - 1 / (1 + np.exp(-np.clip(x @ self.out + self.bias, -30, 30))))
        back = step * self.out * (x > 0)
        self.out += step * x
        self.bias += step
        for k, f in enumerate(self.filters):
            for j in range(len(f)):
                rows, own = at[k] + j, back[k * FILTERS:(k + 1) * FILTERS]
                change = f[j].T * own[:, None]
                f[j] += (vectors[rows] * own[:, None]).T
                for part in words[rows].T:
                    np.add.at(self.embedding, part, change)
        self.embedding[0] = 0

    def logits(self, texts: Texts) -> np.ndarray:
        vectors = self.embedding[texts.table].sum(axis=1)
        pooled = []
        for f in self.filters:
            response = (vectors @ f[0])[texts.words]
            for j in range(1, len(f)):
                response[:-j] += (vectors @ f[j])[texts.words[j:]]
            pooled.append(np.maximum.reduceat(response, texts.bounds[:-1], axis=0))
        return np.maximum(np.concatenate(pooled, axis=1), 0) @ self.out + self.bias


def calibrate(logits: np.ndarray, labels: np.ndarray, language: np.ndarray) -> np.ndarray:
    """For each language the threshold with the fewest errors, halfway between neighbours; few texts take that of all."""
    def best(own: np.ndarray) -> float:
        order = np.argsort(logits[own])
        x, y = logits[own][order], labels[own][order]
        cuts = np.concatenate([[x[0] - 1], (x[1:] + x[:-1]) / 2, [x[-1] + 1]])
        errors = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([np.cumsum((1 - y)[::-1])[::-1], [0]])
        good = np.flatnonzero(errors == errors.min())
        return float(cuts[good[len(good) // 2]])

    if not len(labels) or labels.min() == labels.max():
        return np.zeros(len(FUNCTION_WORDS) + 1)
    every = best(np.ones(len(labels), bool))
    return np.array([best(language == k) if min(labels[language == k].sum(), (1 - labels[language == k]).sum()) >= 20 else every
                     for k in range(len(FUNCTION_WORDS) + 1)])


def fit(docs: DataFrame, labels: DataFrame, trained: int = TRAINED) -> tuple[Network, np.ndarray] | None:
    """Train on at most ``trained`` texts of each label; half as many more set the thresholds.

    Without labelled texts of both kinds nothing can be learned, and there is no model.
    """
    known = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    most = trained + trained // 2
    chosen = known.filter("toxic = 1").orderBy(order).limit(most).unionAll(known.filter("toxic = 0").orderBy(order).limit(most))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas().drop_duplicates("doc_id")  # 2 * most rows
    rows = rows.sample(frac=1, random_state=3)
    y = rows["toxic"].to_numpy(np.int64)
    place = rows.groupby("toxic").cumcount().to_numpy()
    learn = place < 2 / 3 * np.bincount(y, minlength=2)[y]
    if not len(rows) or y[learn].min() == y[learn].max():
        return None
    network = Network(Texts(rows["text"][learn].tolist()), y[learn])
    rest = Texts(rows["text"][~learn].tolist() or [""])
    return network, calibrate(network.logits(rest)[:(~learn).sum()], y[~learn], rest.language[:(~learn).sum()])


def score(docs: DataFrame, model: tuple[Network, np.ndarray] | None) -> DataFrame:
    """``doc_id, score`` of every row; 0.5 is the threshold of the text's language. Null is scored as an empty text.

    Without a model no text counts as toxic: all scores are 0.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    sent = shared(docs.sparkSession, model)

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network, thresholds = sent()
        for frame in frames:
            for at in range(0, len(frame), 1000):
                part = frame.iloc[at:at + 1000]
                texts = Texts(part["text"].tolist())
                margin = network.logits(texts) - thresholds[texts.language]
                yield pd.DataFrame({"doc_id": part["doc_id"], "score": 1 / (1 + np.exp(-np.clip(margin.astype(float), -30, 30)))})

    return docs.select("doc_id", "text").mapInPandas(scored, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, a fifth of all."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = fit(docs, labels.filter(~held_out(F.col("doc_id"))))
    return score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
