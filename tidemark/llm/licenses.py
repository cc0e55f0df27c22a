"""Licence notices in documents, found through an index of their rarest words.

A notice is a run of words with a key phrase inside that must stand word for word.  The
index holds the rarest words of every key phrase with their places; how rare a word is, is
counted over all documents.  A document is looked up by the rare words it has: each occurrence
says where the notice would begin, and only where the places of all of a phrase's rare words
agree, the phrase is compared in full.  The words around it then tell how much of the
notice is there.  Documents without such words, nearly all, are done after one test.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import ascii_words, measure_texts, table, word_lists

#: Licence phrases whose places are counted: the phrase and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Notices as licence texts and file headers have them: label, words, and the key phrase among them.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"
            " and associated documentation files", "permission is hereby granted free of charge"),
    ("mit", "released under the terms of the mit license", "terms of the mit license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without"
            " fee is hereby granted", "with or without fee is hereby granted"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"
            " provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the"
                 " license at http www apache org licenses license 2 0", "apache org licenses license 2 0"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl-3", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0",
     "mozilla public license v 2 0"),
    ("epl-2", "made available under the terms of the eclipse public license 2 0", "eclipse public license 2 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license",
     "creative commons attribution 4 0"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license",
     "creative commons attribution sharealike"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
     "creative commons attribution noncommercial"),
    ("cc0", "dedicated to the public domain under cc0 1 0 universal", "cc0 1 0 universal"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software released"),
]

#: A word is a run of digits, letters and characters beyond ASCII.
LETTERS = ascii_words("0123456789abcdefghijklmnopqrstuvwxyz")
#: Words of a key phrase that the index holds.
RARE = 2

FOUND = ("n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
         "labels string, score double")


class Notice:
    """One run of words to look for, and where its key phrase and rarest words stand in it."""

    def __init__(self, label: str, text: str, key: str, counted: bool, rarity: dict[bytes, float]):
        self.label, self.counted = label, counted
        self.words, self.key = text.encode().split(), key.encode().split()
        self.at = next(k for k in range(len(self.words)) if self.words[k:k + len(self.key)] == self.key)
        self.weights = [rarity[w] for w in self.words]
        places = {word: k for k, word in enumerate(self.key)}
        self.rare = {word: places[word] for word in sorted(places, key=lambda w: (-rarity[w], w))[:RARE]}

    def share(self, words: list[bytes], start: int) -> float:
        """How much of the notice stands around a key phrase at ``start``, rare words counting more."""
        first = start - self.at
        here = sum(weight for k, (word, weight) in enumerate(zip(self.words, self.weights), first)
                   if 0 <= k < len(words) and words[k] == word)
        return min(1.0, here / sum(self.weights))


def licence_words() -> list[bytes]:
    """Every word of a notice."""
    texts = [*PHRASES, *(text for _, text, _ in NOTICES)]
    return sorted({word for text in texts for word in text.encode().split()})


def notices(rarity: dict[bytes, float]) -> list[Notice]:
    """The counted phrases, then all notices."""
    return ([Notice(label, phrase, phrase, True, rarity) for phrase, label in PHRASES.items()]
            + [Notice(*notice, False, rarity) for notice in NOTICES])


def word_rarity(texts: DataFrame) -> dict[bytes, float]:
    """How rare each licence word is: the logarithm of documents per document with the word.

    Returns one number for each licence word, whatever the number of documents.
    """
    vocabulary = frozenset(licence_words())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, n = Counter(), 0
        for batch in batches:
            n += batch.num_rows
            for text in batch.column("text"):
                found = set()
                for words in word_lists(text.as_py() or b"", LETTERS):
                    found |= vocabulary.intersection(words)
                docs.update(found)
        yield pa.RecordBatch.from_pydict({"word": [None, *docs], "n": [n, *docs.values()]},
                                         schema=pa.schema([("word", pa.binary()), ("n", pa.int64())]))

    counts = {word and bytes(word): n for word, n in texts.mapInArrow(count, "word binary, n bigint")
              .groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {word: log((2 + counts.get(None, 0)) / (1 + counts.get(word, 0))) for word in vocabulary}


class Scanner:
    """Finds notices in texts through the index of their rare words."""

    def __init__(self, rarity: dict[bytes, float]):
        self.index = defaultdict(list)
        for notice in notices(rarity):
            for word, place in notice.rare.items():
                self.index[word].append((notice, place))
        self.rare = frozenset(self.index)
        self.reach = max(len(n.words) for n in notices(rarity))

    def begins(self, words: list[bytes]) -> Iterator[tuple[Notice, int]]:
        """Each notice with each place where its key phrase begins."""
        # Both words of some phrase must be there; this settles most texts.
        present = self.rare.intersection(words)
        if len(present) < RARE:
            return
        agree = defaultdict(Counter)
        for k, word in enumerate(words):
            if word in present:
                for notice, place in self.index[word]:
                    agree[notice][k - place] += 1
        for notice, starts in agree.items():
            for start, rare in starts.items():
                if rare == len(notice.rare) and start >= 0 and words[start:start + len(notice.key)] == notice.key:
                    yield notice, start

    def __call__(self, text: bytes | None) -> tuple:
        """The columns of ``FOUND`` for one whole text."""
        n, held, base, labels, score = 0, [], set(), set(), 0.0
        for new in word_lists(text or b"", LETTERS):
            # Pieces of a long text overlap, so that no notice is cut.
            words = held + new
            for notice, start in self.begins(words):
                if notice.counted:
                    base.add((notice.label, n - len(held) + start))
                labels.add(notice.label)
                score = max(score, notice.share(words, start))
            n += len(new)
            held = words[-2 * self.reach:]
        places = [place for _, place in base]
        return (n, len(base), min(places, default=None), max(places, default=None),
                ",".join(sorted({label for label, _ in base})), ",".join(sorted(labels)), score)


def scan(documents: DataFrame) -> DataFrame:
    """The ``doc_id`` of every row and the licence notices in its whole ``text``.

    ``n_words`` are its words; ``n_base`` counts the places of all ``PHRASES``, from
    ``first_word`` to ``last_word`` (words from 0; null without any), and ``base_labels`` names
    them.  ``labels`` also names the ``NOTICES`` whose key phrase is there, and ``score`` tells how
    complete the best notice is, 0 without one.  Labels are distinct, sorted and joined by commas.

    A null text counts as empty and has no labels; repeated rows each get a row.
    Other columns are not read.
    """
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    rarity = word_rarity(texts.select("text"))

    def start():
        scanner = Scanner(rarity)
        names = [part.split()[0] for part in FOUND.split(", ")]
        return lambda batch: dict(zip(names, map(list, zip(*map(scanner, batch)))))

    return measure_texts(texts, "text", start, FOUND)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of all ``documents``."""
    return scan(table(spark, folder, "documents"))
