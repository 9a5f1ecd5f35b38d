"""Packing tokenised documents into fixed-length training sequences.

Documents are cut into full sequences and a rest.  Short rests of one length are
bundled, and the bundles are packed as a cutting-stock problem: their lengths, rounded up to a grid, form a histogram;
a linear program chooses how often to use each pattern of lengths, and new
patterns come from a knapsack that prices them by the program's dual values.
The rounded solution is a short table, which Spark applies to the documents
ranked within each length.  Only the histogram reaches the driver, and its size
depends on the grid alone.

Defined cases: a NULL text counts as empty and still has its end token, so every
document has at least one piece.  Repeated rows are packed separately.  An empty
table gives no sequences.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterator, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fulfilment.llm.common import Numbered, id_and_text, read_table, rows_of, stored, unicode_classes

TOKENIZER = "word_bpe_49k.json"
CAPACITY = 4096
END_TOKEN = 2
#: Lengths are rounded up to this many tokens when patterns are chosen.
GRID = 16
#: Short pieces of one length are bundled up to this many tokens, so that rounding costs little.
BUNDLE = 512
#: Rows that are ranked together; a length with more rows is ranked in parts.
RANKED_TOGETHER = 200_000
#: Bytes of words and their ids that a worker remembers, about.  Less memory costs time.
REMEMBERED = 200 << 20


class WordTokenizer:
    """A tokenizer file, with the ids of words that it has seen before.

    The vocabulary's own split pattern ends a token at every boundary between
    letters, digits and other signs, so a text's ids are its words' ids in a row.
    That holds for composed text; other texts are encoded whole.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        letters, numbers, spaces = unicode_classes()
        endings = "'[sStTmMdD]|'[rR][eE]|'[vV][eE]|'[lL][lL]"
        self.word = re.compile(f"{endings}|[{letters}]+|[{numbers}]|[^{spaces}{letters}{numbers}]+")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known = Numbered()
        self.ids: list[bytes] = []
        self.size = 0
        self.remembered = REMEMBERED

    def forget(self) -> None:
        """Forget the newest words beyond the bound; frequent ones were seen early."""
        while self.size > self.remembered:
            self.size -= self._cost(self.known.popitem()[0])
            self.ids.pop()

    @staticmethod
    def _cost(word: str) -> int:
        """Bytes that a word takes with its number and ids, about."""
        return 240 + 4 * len(word)

    def _whole(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in encoded]

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, encoded as one text and parted at the word ends."""
        ids = np.frombuffer(self._whole([" ".join(words)])[0], "<u4")
        ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
        if len(ends) != len(words):
            return self._whole(words)
        data, ends = ids.tobytes(), ends.tolist()
        return [data[i:j] for i, j in zip([0, *ends], ends)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        plain = [x.isascii() or self._composed(x) for x in texts]
        number = self.known.__getitem__
        words = [list(map(number, self.word.findall(x))) if p else [] for x, p in zip(texts, plain, strict=True)]
        if new := len(self.known) - len(self.ids):
            fresh = self.known.last(new)
            self.size += sum(map(self._cost, fresh))
            self.ids += self._words(fresh)
        ids = self.ids.__getitem__
        encoded = [b"".join(map(ids, w)) if p else self._whole([x])[0] for x, w, p in zip(texts, words, plain, strict=True)]
        self.forget()
        return encoded

    @staticmethod
    def _composed(text: str) -> bool:
        """Whether a text has only composed signs below U+10000, each with one lower case."""
        return len(text.encode("utf-16-le")) == 2 * len(text) and "\u0130" not in text and unicodedata.is_normalized("NFC", text)


@cache
def load(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def tokenized_pieces(
    docs: DataFrame, path: str, capacity: int = CAPACITY, end_token: int = END_TOKEN, remembered: int = REMEMBERED
) -> DataFrame:
    """Tokenise every text, add the end token and cut it into pieces.

    Returns ``doc_id, start, length, ids, doc_tokens``; every piece but a
    document's last fills a sequence.  ``ids`` are little-endian unsigned 32-bit.
    """
    end = np.array([end_token], "<u4").tobytes()
    names = ["doc_id", "start", "length", "ids", "doc_tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(path)
        tokenizer.remembered = remembered
        for batch in batches:
            for doc_ids, texts in rows_of(batch):
                columns: list[list] = [[] for _ in names]
                for doc_id, ids in zip(doc_ids, tokenizer.encode([x or "" for x in texts]), strict=True):
                    ids += end
                    for at in range(0, len(ids), 4 * capacity):
                        piece = ids[at : at + 4 * capacity]
                        for column, value in zip(
                            columns, (doc_id, at // 4, len(piece) // 4, piece, len(ids) // 4), strict=True
                        ):
                            column.append(value)
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return id_and_text(docs).mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long")


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The unbounded knapsack: how many of each size are worth most together."""
    worth = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, "right")
        worth[room] = worth[room - 1]
        if fits:
            options = values[:fits] + worth[room - sizes[:fits]]
            best = int(options.argmax())
            if options[best] > worth[room] + 1e-12:
                worth[room], choice[room] = options[best], best
    pattern = np.zeros(len(sizes), int)
    room = capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return float(worth[capacity]), pattern


def solve_cutting_stock(counts: Mapping[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Patterns and how many sequences use each, covering every counted size.

    ``counts`` maps a size to its number of pieces.  Column generation solves the
    linear program to within a sequence or 0.1 permille; its whole parts are kept
    and what they leave over is packed largest first.
    """
    sizes = np.array(sorted(s for s, n in counts.items() if n > 0), int)
    if not len(sizes):
        return []
    demand = np.array([counts[int(s)] for s in sizes], float)
    patterns = np.diag(capacity // sizes)
    inverse = np.diag(1.0 / np.diag(patterns))
    used = inverse @ demand
    for _ in range(50 * len(sizes)):
        prices = inverse.sum(axis=0)
        worth, pattern = best_pattern(prices, sizes, capacity)
        total = used.sum()
        if worth <= 1 + 1e-9 or total - total / worth < max(0.5, 1e-4 * total):
            break
        entering = inverse @ pattern
        ratios = np.where(entering > 1e-9, np.maximum(used, 0) / np.where(entering > 1e-9, entering, 1), np.inf)
        leaving = int(ratios.argmin())
        patterns[:, leaving] = pattern
        row = inverse[leaving] / entering[leaving]
        step = ratios[leaving]
        inverse -= np.outer(entering, row)
        inverse[leaving] = row
        used -= entering * step
        used[leaving] = step
    left = demand.astype(int)
    plan = []
    for column, times in zip(patterns.T, np.floor(used + 1e-7).astype(int), strict=True):
        if times > 0:
            plan.append((int(times), {int(s): int(n) for s, n in zip(sizes, column, strict=True) if n}))
            left -= times * column
    left = np.maximum(left, 0)
    while left.any():
        room, taken = capacity, {}
        for k in range(len(sizes) - 1, -1, -1):
            n = int(min(left[k], room // sizes[k]))
            if n:
                taken[int(sizes[k])] = n
                left[k] -= n
                room -= n * int(sizes[k])
        plan.append((1, taken))
    return plan


def plan_rows(plan: list[tuple[int, dict[int, int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """The plan by size: which ranks of a size go to which sequences and slots.

    Rows: size, first rank, end rank, pieces a sequence, first sequence, first slot.
    """
    rows, ranked, sequence = [], {}, 0
    for times, pattern in plan:
        slot = 0
        for size, n in sorted(pattern.items(), reverse=True):
            first = ranked.get(size, 0)
            ranked[size] = first + times * n
            rows.append((size, first, ranked[size], n, sequence, slot))
            slot += n
        sequence += times
    return rows


def ranked_within(pieces: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Add ``rank``, from 0 without gaps within each ``key``.

    A key may hold most of the rows, so each is ranked in parts and a part starts
    where the ones before it end.
    """
    parts = 1 + pieces.count() // RANKED_TOGETHER
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(key, "part")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(key, "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    )
    within = F.row_number().over(Window.partitionBy(key, "part").orderBy(*order)) - 1
    return (
        dealt.withColumn("within", within)
        .join(starts, [key, "part"])
        .withColumn("rank", F.col("first") + F.col("within"))
        .drop("part", "first", "within")
    )


def bundles(counts: Mapping[int, int], grid: int, most: int) -> tuple[dict[int, int], list[tuple[int, int, int, int, int]]]:
    """How pieces of each length are bundled before they are planned.

    ``counts`` maps a length to its number of pieces.  Returns the number of bundles of
    each size, in grid steps, and rows ``length, each, from_turn, size, from_place``: from
    that turn on, bundles of ``each`` pieces have that size, and the first of them has that
    place among all bundles of the size.
    """
    places: dict[int, int] = {}
    rows = []
    for length, n in sorted(counts.items()):
        each = min(range(1, max(1, most // length) + 1), key=lambda m: (-(-m * length // grid) * grid / (m * length), m))
        full, rest = divmod(n, each)
        for turn, pieces, times in ((0, each, full), (full, rest, int(rest > 0))):
            if times:
                size = -(-pieces * length // grid)
                rows.append((length, each, turn, size, places.get(size, 0)))
                places[size] = places.get(size, 0) + times
    return places, rows


def pack(pieces: DataFrame, capacity: int = CAPACITY, grid: int = GRID) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    ``pieces`` has ``doc_id``, ``start`` and ``length``; other columns are kept.
    It is read several times, so give it stored.
    """
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    counts, bundled = bundles(lengths, grid, min(BUNDLE, capacity))
    spark = pieces.sparkSession
    ends = {length: turn for length, _, turn, _, _ in bundled}
    bundled = [(*row, ends[row[0]] if ends[row[0]] > row[2] else None) for row in bundled]
    kinds = F.broadcast(spark.createDataFrame(bundled, "length long, each_bundle int, from_turn long, size int, from_place long, to_turn long"))
    rows = plan_rows(solve_cutting_stock(counts, capacity // grid))
    schema = "size int, from_rank long, to_rank long, each int, from_sequence long, from_slot int"
    plan = F.broadcast(spark.createDataFrame(rows, schema))
    bundle = F.floor(F.col("rank") / F.col("each_bundle"))
    turn = F.col("place") - F.col("from_rank")
    placed = (
        ranked_within(pieces, "length", ["doc_id", "start"])
        .join(kinds, "length")
        .where((bundle >= F.col("from_turn")) & (F.col("to_turn").isNull() | (bundle < F.col("to_turn"))))
        .withColumn("place", F.col("from_place") + bundle - F.col("from_turn"))
        .join(plan, "size")
        .where("place >= from_rank AND place < to_rank")
        .withColumn("sequence_id", F.col("from_sequence") + F.floor(turn / F.col("each")))
        .withColumn("slot", F.col("from_slot") + turn % F.col("each"))
    )
    ahead = Window.partitionBy("sequence_id").orderBy("slot", "length", "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        *pieces.columns, "sequence_id", F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset")
    )


def pack_documents(docs: DataFrame, path: str, remembered: int = REMEMBERED, keep: str = "ids") -> DataFrame:
    """Tokenise and pack ``docs``; one row per piece with its token ids and its place.

    A sequence is its pieces' ``ids`` in the order of ``offset``.  Pieces are placed by
    their lengths alone, so the ids are moved only once, to join their places.  ``keep``
    is an SQL expression of what to return of the ids, if not all.
    """
    cut = tokenized_pieces(docs, path, remembered=remembered)
    kept = cut.selectExpr("monotonically_increasing_id() AS piece", "doc_id", "start", "length", keep, "doc_tokens")
    pieces = stored(kept, "token-pieces")
    places = pack(pieces.select("piece", "doc_id", "start", "length")).select("piece", "sequence_id", "offset")
    return pieces.join(places, "piece").drop("piece")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of ``documents`` lies in sequences of 4,096 tokens, with a digest of its ids."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_documents(read_table(spark, folder, "documents"), path, keep="crc32(ids) AS ids_crc32")
