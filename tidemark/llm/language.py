"""Naming the language of a text with a small convolutional network over bytes.

Filters of several widths run over the bytes of a fixed window; the largest response
of each filter in the window goes into a softmax over the languages.  The network is
trained in numpy on a bounded sample of labelled texts.  A text of any length is read
as a row of windows, whose log-probabilities are averaged.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import materialize, measure_texts, table

WIDTHS, FILTERS, WINDOW = (2, 3, 4), 8, 256
#: Labelled texts of each language in training, and windows taken from each.
SAMPLE, WINDOWS = 1500, 2
UNKNOWN = "und"


def windows(text: str) -> np.ndarray:
    """The lower-cased (A-Z) bytes of a text in windows, the last one filled with zeros."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
    full = np.zeros(-(-len(data) // WINDOW) * WINDOW, dtype=np.uint8)
    full[:len(data)] = data
    return full.reshape(-1, WINDOW)


class Network:
    """Filter weights by width, place in the filter and byte; then the output layer."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), dtype=np.float32)

    def responses(self, data: np.ndarray) -> list[np.ndarray]:
        """Per width, the response of each filter at each place of each window."""
        found = []
        for weights in self.filters:
            n = data.shape[1] - len(weights) + 1
            total = weights[0][data[:, :n]]
            for k in range(1, len(weights)):
                total += weights[k][data[:, k:k + n]]
            found.append(total)
        return found

    def log_probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.out + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def read(self, data: np.ndarray) -> np.ndarray:
        """The log-probability of each language for each window."""
        return self.log_probabilities(np.concatenate([r.max(axis=1) for r in self.responses(data)], axis=1))

    def learn(self, data: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One step of gradient descent on a batch of windows."""
        responses = self.responses(data)
        at = [r.argmax(axis=1) for r in responses]
        pooled = np.concatenate([r.max(axis=1) for r in responses], axis=1)
        error = np.exp(self.log_probabilities(pooled))
        error[np.arange(len(labels)), labels] -= 1
        error *= rate / len(labels)
        back = error @ self.out.T
        self.out -= pooled.T @ error
        self.bias -= error.sum(axis=0)
        rows, each = np.arange(len(data))[:, None], np.arange(FILTERS)
        for w, weights in enumerate(self.filters):
            part = back[:, w * FILTERS:(w + 1) * FILTERS]
            for k in range(len(weights)):
                np.subtract.at(weights[k], (data[rows, at[w] + k], each), part)

    def name(self, text: str | None) -> tuple[str, float]:
        """The most likely language of a whole text and its probability."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        data, total = windows(text), 0
        for at in range(0, len(data), 256):
            total = total + self.read(data[at:at + 256]).sum(axis=0, dtype=np.float64)
        chances = np.exp(total / len(data))
        best = int(chances.argmax())
        return self.languages[best], float(chances[best] / chances.sum())


def train(labelled: DataFrame, epochs: int = 8, seed: int = 0) -> Network:
    """Learns from ``text`` and ``lang``; at most ``SAMPLE`` texts of each language are used.

    The sample is drawn by a hash of the text, so it is the same for any order of rows
    and holds equal texts once.  Texts are cut to windows before they are gathered.
    """
    texts = labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}")).select(
        "lang", "text", F.xxhash64("text").alias("place"))
    places = materialize(texts.select("lang", "place").distinct(), "places")
    last = {}
    for name in sorted(r["lang"] for r in places.select("lang").distinct().collect()):
        last[name] = places.where(F.col("lang") == name).orderBy("place").limit(SAMPLE).agg(F.max("place")).first()[0]
    names = list(last)
    picked = F.lit(False)
    for name, end in last.items():
        picked |= (F.col("lang") == name) & (F.col("place") <= end)
    cuts = F.transform(F.sequence(F.lit(1), F.lit(WINDOWS)), lambda k: F.substring(
        "text", F.pmod(F.xxhash64("place", k), F.greatest(F.length("text") - WINDOW // 2, F.lit(1))).cast("int") + 1,
        F.lit(WINDOW)))
    sample = texts.where(picked).select("lang", "place", cuts.alias("cuts")).dropDuplicates(["lang", "place"])
    rng, data, labels = np.random.default_rng(seed), [], []
    for row in sample.orderBy("lang", "place").collect():
        for cut in row["cuts"]:
            data.append(windows(cut)[0])
            labels.append(names.index(row["lang"]))
    network = Network(names, seed)
    if not data:
        return Network([], seed)
    data, labels = np.stack(data), np.array(labels)
    for epoch in range(epochs):
        order = rng.permutation(len(data))
        for at in range(0, len(order), 64):
            part = order[at:at + 64]
            network.learn(data[part], labels[part], 0.5 / (1 + epoch))
    return network


def name_languages(texts: DataFrame, network: Network) -> DataFrame:
    """Replaces ``text`` by ``lang_pred`` and ``score`` (0 to 1).

    Null texts and texts without letters are ``und`` with a score of 0.
    """
    shared = texts.sparkSession.sparkContext.broadcast(network)

    def start():
        network = shared.value

        def measure(batch: list) -> dict:
            found = [network.name(text) for text in batch]
            return {"lang_pred": [n for n, _ in found], "score": [s for _, s in found]}

        return measure

    return measure_texts(texts, "text", start, "lang_pred string, score double")


def held_out() -> Column:
    """A quarter of the documents, from which nothing is learned."""
    return F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every row of ``documents``."""
    documents = table(spark, folder, "documents")
    network = train(documents.where(~held_out()))
    return name_languages(documents.select("doc_id", held_out().alias("held_out"), "text"), network)
