"""Quality rules for documents: repetition counts and n-gram perplexity bands.

A document is rejected when it is very short, when too much of it repeats, or
when a character n-gram model finds it much less or much more predictable than
the other texts of its language.

The language models are modified Kneser-Ney models of real characters, one for each
language label.  An n-gram is a number with ``BITS`` bits for each character, so all
scripts are told apart.  Spark counts the n-grams of every document; the finished
models (sorted arrays of n-grams with their probabilities) are sent to every task, so
the driver needs memory for the distinct n-grams of all languages.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import materialize, measure_texts, small_batches, table

#: Bits of a character in an n-gram.
BITS = 16
#: Characters as n-grams hold them: see ``_symbol_table``.
SYMBOLS = range(1 << BITS)
ORDER = 4
#: The model of texts without a language.
OTHER = "other"
#: Characters that are counted or scored in one go, unless a single text has more.
CHUNK = 250_000

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SIGNS = b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Half-width of the perplexity band, in robust standard deviations of a language.
BAND = 8.0
#: Texts of this many letters vary about twice as much as long ones.
SHORT = 400

COUNTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
MEASURED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "model", "bits", "letters")


def _symbol_table() -> tuple[np.ndarray, np.ndarray]:
    """The symbol of each code point below 0x10000, and whether it belongs to a word.

    Letters lose their case, all digits are one symbol, and so is all white space.
    Vowel signs and other marks belong to words as letters do.
    """
    symbols, letters = np.arange(len(SYMBOLS), dtype=np.uint64), np.zeros(len(SYMBOLS), dtype=bool)
    for point in SYMBOLS:
        ch = chr(point)
        if ch.isspace() or point < 32:
            symbols[point] = ord(" ")
        elif ch.isdecimal():
            symbols[point] = ord("0")
        elif unicodedata.category(ch)[0] in "LM":
            letters[point] = True
            if len(ch.lower()) == 1:
                symbols[point] = ord(ch.lower())
    return symbols, letters


SYMBOL, LETTER = _symbol_table()


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def grams(text: str) -> np.ndarray:
    """The n-gram that ends at each character; white space stands before the text.

    Characters beyond the first 0x10000 share the 2,048 numbers that no character has.
    """
    points = _points(text)
    symbols = np.full(len(points) + ORDER - 1, ord(" "), dtype=np.uint64)
    symbols[ORDER - 1:] = SYMBOL[np.where(points < len(SYMBOLS), points, 0xD800 + points % 2048)]
    n, code = len(points), np.zeros(len(points), dtype=np.uint64)
    for k in range(ORDER):
        code = (code << np.uint64(BITS)) | symbols[k:k + n]
    return code


def letter_count(points: np.ndarray) -> int:
    """Letters and marks; beyond the first 0x10000 characters, those of the ideographic planes."""
    low = points < len(SYMBOLS)
    return int(LETTER[points[low]].sum() + (points[~low] >= 0x20000).sum())


def cross_entropy(text: str, each: np.ndarray) -> tuple[int, float, int]:
    """The model that fits a text best, its bits per letter, and the letters.

    ``each`` holds the bits of every character under every model.  A text can change
    its language, so each line counts under the model that finds it most predictable.
    Dividing by letters alone makes signs between words cost instead of dilute.
    """
    points = _points(text)
    starts = np.concatenate([[0], np.flatnonzero(points[:-1] == 10) + 1])
    lines = np.add.reduceat(each, starts, axis=0, dtype=np.float64)
    letters = letter_count(points)
    return int(lines.sum(axis=0).argmin()), float(lines.min(axis=1).sum()) / max(1, letters), letters


def chunks(texts: list[str]) -> Iterator[list[str]]:
    """``texts`` in order, in lists of about ``CHUNK`` characters."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


def count_grams(documents: DataFrame) -> DataFrame:
    """How often each n-gram occurs per language (``lang``, ``gram``, ``n``) in all documents.

    Each task adds up its own documents first, so about one row per distinct n-gram
    and task is shuffled.
    """
    def add(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        codes, at = np.unique(np.concatenate([c for c, _ in held]), return_inverse=True)
        return codes, np.bincount(at, weights=np.concatenate([n for _, n in held])).astype(np.int64)

    def rows(lang: str, codes: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"lang": lang, "gram": codes.view(np.int64), "n": counts})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for part in chunks(texts.tolist()):
                    new = np.unique(np.concatenate([grams(text) for text in part]), return_counts=True)
                    found[lang] = add([found[lang], new]) if lang in found else new
                    if len(found[lang][0]) > 2 * CHUNK:
                        yield rows(lang, *found.pop(lang))
        for lang, counted in found.items():
            yield rows(lang, *counted)

    texts = documents.where("text <> ''").select(F.coalesce("lang", F.lit(OTHER)).alias("lang"), "text")
    return (small_batches(texts).mapInPandas(count, "lang string, gram bigint, n bigint")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


class KneserNey:
    """A modified Kneser-Ney model of one language.

    For each order it holds the sorted codes of the n-grams seen with their
    interpolated probabilities, and the sorted codes of the contexts with the
    weight that they leave to the next lower order.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        """``codes``: the distinct n-grams of the highest order; ``counts``: how often each occurs."""
        size = len(SYMBOLS)
        by_order = {ORDER: (codes.astype(np.uint64), counts)}
        for order in range(ORDER - 1, 0, -1):
            # In lower orders an n-gram counts once for each character seen before it.
            by_order[order] = np.unique(by_order[order + 1][0] % size ** order, return_counts=True)
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for order in range(1, ORDER + 1):
            codes, counts = by_order[order]
            place = np.argsort(codes)
            codes, counts = codes[place], counts[place].astype(np.float64)
            cut = self._discounts(counts)[np.minimum(counts, 3).astype(int)]
            contexts, at = np.unique(codes // size, return_inverse=True)
            total = np.bincount(at, weights=counts)
            weight = np.bincount(at, weights=cut) / total
            lower = self.probability(codes % size ** (order - 1), order - 1)
            own = (counts - cut) / total[at] + weight[at] * lower
            self.levels.append((codes, own, contexts, weight))

    @staticmethod
    def _discounts(counts: np.ndarray) -> np.ndarray:
        """What is taken off counts of 0, 1, 2, and 3 or more."""
        n = [max(1, int((counts == k).sum())) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        cuts = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
        return np.array([0.0, *(min(max(c, 0.05), 0.95 * k) for k, c in enumerate(cuts, 1))])

    def probability(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """The probability of each n-gram's last character after its first ones."""
        size, codes = len(SYMBOLS), codes.astype(np.uint64)
        if order == 0:
            return np.full(len(codes), 1 / size)
        seen, own, contexts, weight = self.levels[order - 1]
        at = np.minimum(np.searchsorted(seen, codes), len(seen) - 1)
        out, known = own[at], seen[at] == codes
        rest = codes[~known]
        if len(rest):
            lower = self.probability(rest % size ** (order - 1), order - 1)
            at = np.minimum(np.searchsorted(contexts, rest // size), len(contexts) - 1)
            out[~known] = lower * np.where(contexts[at] == rest // size, weight[at], 1.0)
        return out


def train(documents: DataFrame) -> dict[str, KneserNey]:
    """One model for each language that has texts."""
    counts = count_grams(documents).toPandas()
    return {lang: KneserNey(own["gram"].to_numpy().view(np.uint64), own["n"].to_numpy())
            for lang, own in counts.groupby("lang") if len(own)}


def repetition(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, signs, repeated lines and repeated words of a text.

    A line repeats when it holds a word and equals an earlier line.  A word repeats
    when it lies in a window of ``WINDOW`` words that occurs twice or more.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    chars = len(text or "") - len(data) + len(data.translate(None, WHITE_SPACE))
    signs = len(data) - len(data.translate(None, SIGNS))
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    repeated, n = 0, len(words) - WINDOW + 1
    if n > 1:
        hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
        windows = np.zeros(n, dtype=np.uint64)
        for k in range(WINDOW):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
        place = np.argsort(windows, kind="stable")
        ordered = windows[place]
        twin = ordered[1:] == ordered[:-1]
        if twin.any():
            found = np.zeros(n, dtype=bool)
            found[place[1:][twin]] = found[place[:-1][twin]] = True
            edge = np.zeros(len(words) + 1, dtype=np.int64)
            edge[:n] += found
            edge[WINDOW:WINDOW + n] -= found
            repeated = int((np.cumsum(edge) > 0).sum())
    return len(words), chars, signs, len(lines) - len(set(lines)), repeated


def score(texts: DataFrame, models: dict[str, KneserNey], keep: bool = False) -> DataFrame:
    """Replace ``text`` by its repetition counts and perplexity, in one pass; ``keep`` keeps it.

    Adds the columns of ``COUNTS``, ``model`` (the language whose model finds the
    text most predictable, since the label of a document can be wrong), ``bits``
    (its cross-entropy per letter; null for an empty text) and ``letters``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(models)

    def start():
        models = shared.value
        names = sorted(models)

        def perplexity(part: list[str]) -> Iterator[tuple[str | None, float | None, int]]:
            # Texts share most n-grams, so each distinct one is looked up once for all of them.
            codes, at = np.unique(np.concatenate([grams(text) for text in part]), return_inverse=True)
            bits = np.stack([-np.log2(models[name].probability(codes)) for name in names], axis=1).astype(np.float32)
            end = 0
            for text in part:
                start, end = end, end + len(text)
                k, cost, letters = cross_entropy(text, bits[at[start:end]])
                yield names[k], cost, letters

        def measure(batch: list) -> dict:
            scored = (row for part in chunks([text for text in batch if text and names]) for row in perplexity(part))
            rows = [(*repetition(text), *(next(scored) if text and names else (None, None, 0))) for text in batch]
            return dict(zip(MEASURED, map(list, zip(*rows))))

        return measure

    return measure_texts(texts, "text", start, f"{COUNTS}, model string, bits double, letters bigint", keep)


def judge(documents: DataFrame) -> DataFrame:
    """One row per document with its ``doc_id``, counts, ``base_failed`` and ``kept``."""
    return add_verdict(score(documents.select("doc_id", "text"), train(documents)))


def add_verdict(scored: DataFrame) -> DataFrame:
    """Scored documents with ``base_failed`` and ``kept``.

    The band of a language is its median cross-entropy plus and minus ``BAND``
    robust standard deviations, taken over all documents that pass the repetition
    rules; it is wider for short texts.  Null and empty texts fail for want of words.
    """
    scored = materialize(scored, "quality")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    scored = scored.withColumn("base_failed", failed)
    quartiles = F.percentile_approx("bits", F.array(F.lit(.25), F.lit(.5), F.lit(.75)), 10_000)
    bands = (scored.where("not base_failed").groupBy("model").agg(quartiles.alias("q"))
             .select("model", F.col("q")[1].alias("middle"),
                     F.greatest((F.col("q")[2] - F.col("q")[0]) / 1.349, F.lit(0.01)).alias("spread")))
    reach = BAND * F.col("spread") * F.sqrt(1 + SHORT / F.greatest("letters", F.lit(1)))
    inside = F.abs(F.col("bits") - F.col("middle")) <= reach
    return (scored.join(F.broadcast(bands), "model", "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every row of ``documents``, with the counts behind it."""
    return judge(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "model", "bits", "middle", "spread", "letters")


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their columns unchanged.

    Texts are written beside their scores, so that no join has to find them again.
    """
    others = F.struct(*[c for c in documents.columns if c != "text"])
    judged = add_verdict(score(documents.select(others.alias("others"), "text"), train(documents), keep=True))
    return judged.where("kept").select(
        *[F.col("text") if c == "text" else F.col("others").getField(c).alias(c) for c in documents.columns])
