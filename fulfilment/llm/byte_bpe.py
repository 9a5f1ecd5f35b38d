"""Byte-level BPE encoding and decoding of whole texts.

A text is split by the vocabulary's pattern; each piece starts as single bytes
and the adjacent pair with the lowest merge rank is joined until none is left.
The next pair comes from a :class:`RankQueue`, so a piece of n bytes takes about
n steps however long it is: a line of a hundred thousand equal signs costs no
more per byte than a word.

Defined cases: a NULL text counts as empty and has no ids.  Special tokens are
ordinary text.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fulfilment.llm.common import Numbered, id_and_text, read_table, rows_of, unicode_classes

VOCABULARY = "byte_bpe_50k.tiktoken"
#: Pieces whose ids a worker remembers before it starts anew.
REMEMBERED = 800_000
#: A byte that no UTF-8 text has. It parts pieces that are merged together.
BETWEEN = b"\xff"


class RankQueue:
    """Positions by merge rank, lowest rank and then leftmost position first.

    Each rank has a bucket of positions.  A bitmap says which buckets hold
    anything, in words of 256 ranks, and ``top`` says which words aren't zero;
    the lowest set bits lead to the next rank.
    """

    __slots__ = ("buckets", "words", "top")

    def __init__(self, ranks: int) -> None:
        self.buckets: dict[int, list[int]] = {}
        self.words = [0] * ((ranks >> 8) + 1)
        self.top = 0

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.put(rank, [position])
        else:
            bucket.append(position)

    def put(self, rank: int, positions: list[int]) -> None:
        self.buckets[rank] = positions
        self.words[rank >> 8] |= 1 << (rank & 255)
        self.top |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, list[int]]:
        """The lowest rank and all of its positions, leftmost first."""
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        rank = word << 8 | (bits & -bits).bit_length() - 1
        self.words[word] = bits = bits & (bits - 1)
        if not bits:
            self.top &= self.top - 1
        return rank, sorted(self.buckets.pop(rank))


def merge(piece: bytes, ranks: dict[bytes, int], queue: RankQueue) -> list[int]:
    """The ids of one piece of text.  ``queue`` is empty before and after."""
    rank_of, push = ranks.get, queue.push
    whole = rank_of(piece)
    if whole is not None:
        return [whole]
    size = len(piece)
    after = list(range(1, size + 2))  # where the part after the one at i starts
    before = list(range(-1, size))
    wanted: list[int | None] = [None] * (size + 1)  # rank of the pair at i; entries of the queue that differ are stale
    for i in range(size - 1):
        wanted[i] = rank = rank_of(piece[i : i + 2])
        if rank is not None:
            push(rank, i)
    while queue.top:
        current, positions = queue.pop()
        for turn, i in enumerate(positions, 1):
            if wanted[i] != current:
                continue
            least = current
            middle = after[i]
            after[i] = end = after[middle]
            before[end] = i
            wanted[middle] = wanted[i] = None
            if end < size:
                wanted[i] = rank = rank_of(piece[i : after[end]])
                if rank is not None:
                    push(rank, i)
                    least = min(least, rank)
            if i:
                start = before[i]
                wanted[start] = rank = rank_of(piece[start:end])
                if rank is not None:
                    push(rank, start)
                    least = min(least, rank)
            if least < current and turn < len(positions):
                queue.put(current, positions[turn:])  # the new pair comes first
                break
    ids, i = [], 0
    while i < size:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class ByteBpe:
    """Encoder and decoder of one rank file."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.merged = {token: rank for token, rank in self.ranks.items() if BETWEEN not in token[:-1] + token[1:]}
        self.queue = RankQueue(max(self.ranks.values(), default=0))
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        letters, numbers, spaces = unicode_classes()
        other = f"[^{spaces}{letters}{numbers}]"
        endings = "'s|'t|'re|'ve|'m|'ll|'d"
        self.fast = re.compile(
            f" ?[{letters}]+| ?[{numbers}]+|{endings}| ?{other}+|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
        )
        self.forget()

    def forget(self) -> None:
        self.known = Numbered()
        self.ids: list[bytes] = []

    def split(self, text: str) -> list[str]:
        if text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text):
            return self.fast.findall(text)
        import regex

        return regex.findall(
            r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+", text
        )

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece.

        Those that aren't a token are merged in one go: what a piece takes from the
        common queue comes in the same order as from its own.
        """
        data = [p.encode() for p in pieces]
        rest = [d for d in data if d not in self.ranks]
        ids = np.array(merge(BETWEEN.join(rest), self.merged, self.queue) if rest else [], "<u4")
        stops = [*np.flatnonzero(ids == self.ranks[BETWEEN]).tolist(), len(ids)]
        found = iter([ids[i:j].tobytes() for i, j in zip([0, *(s + 1 for s in stops)], stops)])
        return [next(found) if (rank := self.ranks.get(d)) is None else rank.to_bytes(4, "little") for d in data]

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.forget()
        number = self.known.__getitem__
        texts = [list(map(number, self.split(x or ""))) for x in texts]
        if new := len(self.known) - len(self.ids):
            self.ids += self._pieces(self.known.last(new))
        return [b"".join(map(self.ids.__getitem__, x)) for x in texts]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def load(path: str) -> ByteBpe:
    """The encoder of a rank file, read once per worker."""
    return ByteBpe(path)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and the ``ids`` of its whole text, little-endian unsigned 32-bit.

    ``path`` names a rank file that every executor can open.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in batches:
            for doc_ids, texts in rows_of(batch):
                yield pa.record_batch(
                    [pa.array(doc_ids, pa.int64()), pa.array(bpe.encode(texts), pa.binary())], ["doc_id", "ids"]
                )

    return id_and_text(docs).mapInArrow(encode, "doc_id long, ids binary")


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Encode and decode every text; return counts and digests of both results.

    Columns: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in batches:
            for doc_ids, texts in rows_of(batch):
                ids = bpe.encode(texts)
                yield pa.record_batch(
                    [
                        pa.array(doc_ids, pa.int64()),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                        pa.array([hashlib.sha256(bpe.decode(x)).hexdigest() for x in ids]),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return id_and_text(docs).mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every text of ``documents``."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return round_trip(read_table(spark, folder, "documents"), path)
