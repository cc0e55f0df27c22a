"""Packing examples into training sequences of a fixed length.

A sequence has three limits: tokens, segments (pieces of examples) and tokens that
bear loss.  Each piece goes to the open sequence where the dot product of its needs
and the sequence's free room is largest.  Examples can be cut, so a piece that fits
nowhere fills up the best sequence and its rest moves on.  Sequences that end with
free tokens are split into lengths that are powers of two, which need no padding.

Every task packs the rows of its own partition, without a shuffle.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from tidemark.llm.common import small_batches, table

#: Every code point that tokenizers treat as white space.
SPACES = "\t-\r \x85\xa0  -     　"
#: A word with the white space before it; no token of a byte-level vocabulary spans two of them.
WORD = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
#: How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose tokens a Python worker remembers.
REMEMBERED = 200_000
END = b"\0\0\0\0"
OPEN = 32


def byte_merges(tokenizer) -> tiktoken.Encoding:
    """The merges of a byte-level vocabulary, for encoding single words with little overhead.

    Such vocabularies write each byte as a printable character: itself, or one counted
    up from 256.  Their tokens are numbered in the order in which they are merged.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    spelled = {chr(b): b for b in plain}
    spelled |= {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))}
    ranks = {bytes(spelled[c] for c in token): number
             for token, number in tokenizer.get_vocab(with_added_tokens=False).items()
             if all(c in spelled for c in token)}
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    ranks = {token: number for token, number in ranks.items() if token.decode("latin-1") not in special}
    return tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merges = byte_merges(self.tokenizer)
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """Words are encoded once and remembered; texts that spell out a special token as a whole."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, out = self.known, []
        for text in texts:
            if text and any(s in text for s in self.special):
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
                out.append(np.array(ids, dtype="<u4").tobytes())
                continue
            words = WORD.findall(text or "")
            for word in set(words).difference(known):
                known[word] = np.array(self.merges.encode_ordinary(word), dtype="<u4").tobytes()
            out.append(b"".join(map(known.__getitem__, words)))
        return out


@cache
def encoder(path: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs."""
    return Encoder(path)


@dataclass
class Piece:
    """Part of an example: where it starts there, its ids, and how many of them bear loss."""

    example: int
    start: int
    ids: bytes
    prompt: int  # ids of the whole example that bear no loss; they come first

    @property
    def tokens(self) -> int:
        return len(self.ids) // 4

    @property
    def loss(self) -> int:
        return self.tokens - min(self.tokens, max(0, self.prompt - self.start))

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        return (Piece(self.example, self.start, self.ids[:4 * tokens], self.prompt),
                Piece(self.example, self.start + tokens, self.ids[4 * tokens:], self.prompt))


@dataclass
class Packer:
    """Open sequences and the pieces in them."""

    limits: tuple[int, int, int]
    room: np.ndarray = field(init=False)
    held: list[list[Piece]] = field(init=False)

    def __post_init__(self):
        self.room = np.tile(np.array(self.limits, dtype=np.int64), (OPEN, 1))
        self.held = [[] for _ in range(OPEN)]

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Places a piece and yields the sequences that this completes."""
        size = self.limits[0]
        while piece.tokens:
            if piece.tokens >= size and piece.start >= piece.prompt and self.limits[2] >= size:
                first, piece = piece.cut(size)
                yield [first]
                continue
            need = np.array([piece.tokens, 1, piece.loss])
            match = (self.room / self.limits) @ (need / self.limits)
            fits = (self.room >= need).all(axis=1)
            at = int(np.where(fits, match, -1.0).argmax() if fits.any() else match.argmax())
            take = piece.tokens if fits[at] else self._part(piece, self.room[at])
            first, piece = piece.cut(take)
            self.held[at].append(first)
            self.room[at] -= (first.tokens, 1, first.loss)
            if self.room[at].min() <= 0:
                yield from self.close(at)

    @staticmethod
    def _part(piece: Piece, room: np.ndarray) -> int:
        """The most tokens of a piece that fit in some room."""
        free = min(piece.tokens, max(0, piece.prompt - piece.start))
        return int(min(piece.tokens, room[0], free + room[2]))

    def close(self, at: int) -> Iterator[list[Piece]]:
        """Yields a sequence; one that isn't full goes out in lengths that are powers of two."""
        pieces, self.held[at] = self.held[at], []
        self.room[at] = self.limits
        left = sum(p.tokens for p in pieces)
        while left:
            want = self.limits[0] if left == self.limits[0] else 1 << (left.bit_length() - 1)
            left -= want
            out = []
            while want:
                first, rest = pieces[0].cut(min(want, pieces[0].tokens))
                out.append(first)
                want -= first.tokens
                pieces = ([rest] if rest.tokens else []) + pieces[1:]
            yield out

    def finish(self) -> Iterator[list[Piece]]:
        """Moves the pieces of the emptiest sequences into the fuller ones, then closes all."""
        rest = sorted((pieces for pieces in self.held if pieces), key=lambda own: sum(p.tokens for p in own))
        self.__post_init__()
        self.room[1:] = 0  # one sequence is filled after the other
        for pieces in rest:
            for piece in pieces:
                for done in self.add(piece):
                    yield done
                    self.room[1:] = 0
        yield from self.close(0)


def pack(examples: DataFrame, tokenizer: str, length: int = 1024, segments: int = 256,
         loss: int | None = None, prompt: str | None = None) -> DataFrame:
    """Cuts and packs the ``text`` of every row; one row per piece.

    A row's ids are those of ``prompt`` (the name of a column, if given), of ``text``
    and an end id of 0; nulls count as empty.  The ids of the prompt bear no loss.
    Returns ``doc_id``, ``start`` (ids of the example before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` within the sequence.
    """
    schema = T.StructType([examples.schema["doc_id"], *T.StructType.fromDDL(
        "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint").fields])
    kinds = to_arrow_schema(schema)
    limits = (length, segments, loss or length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(tokenizer), Packer(limits)
        number = TaskContext.get().partitionId() << 40
        names: dict[int, list] = {}  # of examples with open pieces: doc_id, tokens, tokens not yet written
        seen, rows = 0, []

        def write(sequence: list[Piece]) -> None:
            nonlocal number
            offset = 0
            for p in sequence:
                own = names[p.example]
                rows.append((own[0], p.start, p.tokens, p.ids, own[1], number, offset))
                offset += p.tokens
                own[2] -= p.tokens
                if not own[2]:
                    del names[p.example]
            number += 1

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows)) if rows else [[]] * len(kinds)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kinds)], schema=kinds)

        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = encode(part.column("text").to_pylist())
                prompts = encode(part.column("prompt").to_pylist())
                for doc, before, ids in zip(part.column("doc_id").to_pylist(), prompts, texts):
                    piece = Piece(seen, 0, before + ids + END, len(before) // 4)
                    names[seen] = [doc, piece.tokens, piece.tokens]
                    seen += 1
                    for sequence in packer.add(piece):
                        write(sequence)
                yield flush()
        # The worker may go on to other work, which needs the memory.
        encode.known.clear()
        for sequence in packer.finish():
            write(sequence)
        yield flush()

    before = F.col(prompt) if prompt else F.lit("")
    return small_batches(examples).select("doc_id", "text", before.alias("prompt")).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` cut into sequences of at most 1024 tokens, with a checksum of each piece."""
    return summarize(pack(table(spark, folder, "documents"), default_tokenizer()))


def summarize(pieces: DataFrame) -> DataFrame:
    """Packed pieces with the checksum of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
