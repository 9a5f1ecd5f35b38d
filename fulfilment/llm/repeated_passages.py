"""Removing passages that repeat anywhere in a corpus.

A byte goes when it lies in a string of at least ``MIN_LENGTH`` bytes that also
starts earlier: in a document with a smaller id or further up in the same one.

Equal strings are brought together by anchors.  The anchor of a string is the
smallest hash among its 32-byte substrings, so neighbouring strings mostly share
one and form a piece of text, and equal strings have equal anchors.  Pieces whose
anchor stands nowhere else are done.  Pieces that are equal as a whole need only their
first copy.  What is left are pieces that agree in part, and these go through a
Burrows-Wheeler transform: backward extension, breadth first, finds the places
where sorted suffixes share 0, 1, 2, ... bytes and stops at ``MIN_LENGTH``, where
the suffixes still together are the repeated strings.

An anchor may occur in any share of all documents.  Its pieces are then dealt to
several transforms, and strings that survived one are compared by digest.

Defined cases: a NULL text counts as empty and loses nothing.  Rows that
share an id are texts of their own, in the order of a hash; rows without an id come last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulfilment.llm.common import free_name, id_and_text, odd_powers, read_table, rows_of, stored, with_row_number

MIN_LENGTH = 100
ANCHOR = 32
#: Strings that start in one anchor's choice, at most, when no hash repeats.
REACH = MIN_LENGTH - ANCHOR + 1
#: Pieces of one anchor that go through the same transform.
TOGETHER = 4096
#: Bytes in one transform. Small anchors share one; a piece is never parted.
TRANSFORMED = 1 << 17

_MIX = np.random.default_rng(11).integers(0, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def substring_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of the ``ANCHOR`` bytes from each position on."""
    hashes, size = _MIX[np.frombuffer(data, np.uint8)], 1
    while size < ANCHOR:
        hashes = hashes[:-size] * np.uint64(pow(0x9E3779B97F4A7C15, size, 1 << 64)) + hashes[size:]
        size *= 2
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def sliding(pick: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The smallest or largest of each ``REACH`` values in a row."""
    size = 1
    while size * 2 <= REACH:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - REACH + size], values[REACH - size :])


def anchor_places(hashes: np.ndarray, least: np.ndarray) -> np.ndarray:
    """The hash at every position that is the smallest of some string."""
    edge = np.zeros(REACH - 1, np.uint64)
    return hashes[sliding(np.maximum, np.concatenate([edge, least, edge])) == hashes]


def anchors(data: bytes) -> np.ndarray:
    """The anchors of a text, once for each place where one stands."""
    if len(data) < MIN_LENGTH:
        return np.zeros(0, np.int64)
    hashes = substring_hashes(data)
    return anchor_places(hashes, sliding(np.minimum, hashes)).view(np.int64)


def anchored_pieces(data: bytes) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, first start and number of starts of each piece.

    Last comes whether the anchor stands in the text again; such a piece may
    repeat a string within itself.
    """
    if len(data) < MIN_LENGTH:
        return (*(np.zeros(0, np.int64),) * 4, np.zeros(0, bool))
    hashes = substring_hashes(data)
    least = sliding(np.minimum, hashes)
    strings = len(least)
    places, times = np.unique(anchor_places(hashes, least), return_counts=True)
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    ends = np.append(starts[1:], strings)
    up, down = odd_powers(len(hashes))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)])])
    content = (sums[ends + REACH - 1] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)
    again = times[np.searchsorted(places, least[starts])] > 1
    return least[starts].view(np.int64), content.view(np.int64), starts, ends - starts, again


def sorted_rotations(text: np.ndarray) -> np.ndarray:
    """Start positions in the order of the next 128 bytes or more, from the end to the start again.

    Each step joins the ranks of as many neighbouring stretches as 64 bits hold.
    """
    n = len(text)
    packed = np.zeros(n, np.uint64)
    for i in range(8):
        packed = (packed << np.uint64(8)) | np.roll(text, -i)
    known, bits = 8, max(1, int(n).bit_length())
    joined = min(3, 64 // bits)
    while True:
        order = np.argsort(packed)
        ranked = packed[order]
        ranks = np.empty(n, np.uint64)
        ranks[order] = np.cumsum(np.concatenate([[False], ranked[1:] != ranked[:-1]])).astype(np.uint64)
        if known > MIN_LENGTH or ranks[order[-1]] == n - 1:
            return order
        packed = ranks
        for i in range(1, joined):
            packed = (packed << np.uint64(bits)) | np.roll(ranks, -i * known)
        known *= joined


def shared_prefix_groups(text: np.ndarray, length: int = MIN_LENGTH) -> np.ndarray:
    """A number for each position, equal where the next ``length`` bytes are.

    ``follows`` leads from a place in the transform to the place of the same
    rotation without its first byte.  Two neighbours share one byte more than the
    neighbours that they lead to, so each round extends the borders found in the
    last one backwards by a byte, and a border is found at its exact length.
    """
    order = sorted_rotations(text)
    transform = text[order - 1]
    follows = np.argsort(transform, kind="stable")
    first = transform[follows]
    border = np.concatenate([[True], first[1:] != first[:-1]])
    open_ = np.flatnonzero(~border)
    before, after = follows[open_ - 1], follows[open_]
    fresh = border
    for _ in range(1, length):
        passed = np.cumsum(fresh, dtype=np.int32)
        apart = passed[before] != passed[after]
        if not apart.any():
            break
        fresh = np.zeros(len(text), bool)
        fresh[open_[apart]] = True
        border |= fresh
        open_, before, after = open_[~apart], before[~apart], after[~apart]
    groups = np.empty(len(text), np.int64)
    groups[order] = np.cumsum(border)
    return groups


def repeated_starts(strings: list[bytes]) -> list[np.ndarray]:
    """Where in each string ``MIN_LENGTH`` bytes start that also start earlier.

    Earlier means in a string further up the list or further left in the same.
    """
    sizes = np.array([len(s) for s in strings])
    ends = np.cumsum(sizes)
    text = np.frombuffer(b"".join(strings), np.uint8)
    room = np.repeat(ends, sizes) - np.arange(len(text))
    whole = np.flatnonzero(room >= MIN_LENGTH)
    repeated = np.zeros(len(text), bool)
    if len(whole):
        _, first = np.unique(shared_prefix_groups(text)[whole], return_index=True)
        repeated[whole] = True
        repeated[whole[first]] = False
    return [np.flatnonzero(part) for part in np.split(repeated, ends[:-1])]


def as_spans(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges that strings from consecutive starts cover."""
    breaks = np.flatnonzero(np.diff(starts) > 1) + 1
    firsts = starts[np.concatenate([[0], breaks])] if len(starts) else starts
    lasts = starts[np.append(breaks - 1, -1)] if len(starts) else starts
    return firsts, lasts + MIN_LENGTH


SPAN = "doc_id long, from_byte long, to_byte long"


def _anchors(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in rows_of(batch):
                yield pa.record_batch([pa.array(np.concatenate([anchors(x.encode()) for x in texts]))], ["anchor"])

    return docs.mapInArrow(find, "anchor long")


def _pieces(docs: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, texts in rows_of(batch):
                found = [anchored_pieces(x.encode()) for x in texts]
                columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                owner = np.repeat(np.array(doc_ids), [len(f[0]) for f in found])
                yield pa.record_batch([pa.array(c) for c in (*columns, owner)], names)

    names = ["anchor", "content", "start", "starts", "again", "doc_id"]
    return docs.mapInArrow(cut, "anchor long, content long, start long, starts long, again boolean, doc_id long")


def _texts_of(pieces: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the ``bytes`` of pieces; those of a document are cut out together."""
    wanted = pieces.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "part", "parts", "start", "starts")).alias("pieces"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, texts, lists in rows_of(batch, 64):
                rows = [
                    {**p, "doc_id": doc_id, "bytes": data[p["start"] : p["start"] + p["starts"] + MIN_LENGTH - 1]}
                    for doc_id, data, ps in zip(doc_ids, map(str.encode, texts), lists, strict=True)
                    for p in ps
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([(c, pa.int64()) for c in ("anchor", "part", "parts", "doc_id", "start")] + [("bytes", pa.binary())])
    return docs.join(wanted, "doc_id").mapInArrow(cut, "anchor long, part long, parts long, doc_id long, start long, bytes binary")


def _compare(pieces: DataFrame) -> DataFrame:
    """Spans repeated among pieces with one anchor and part, by transforms.

    Of anchors in several parts, the strings that stay come back too, with their
    digest, as they may repeat in another part.
    """
    kinds = pa.schema([("doc_id", pa.int64()), ("from_byte", pa.int64()), ("to_byte", pa.int64()), ("digest", pa.binary())])

    def transform(rows: list[dict]) -> pa.RecordBatch:
        out = []
        for row, repeated in zip(rows, repeated_starts([r["bytes"] for r in rows]), strict=True):
            for a, b in zip(*as_spans(repeated), strict=True):
                out.append((row["doc_id"], row["start"] + int(a), row["start"] + int(b), None))
            if row["parts"] > 1:
                for i in np.setdiff1d(np.arange(len(row["bytes"]) - MIN_LENGTH + 1), repeated).tolist():
                    digest = hashlib.blake2b(row["bytes"][i : i + MIN_LENGTH], digest_size=16).digest()
                    out.append((row["doc_id"], row["start"] + i, row["start"] + i + MIN_LENGTH, digest))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds.types, strict=True)] if out else [pa.array([], t) for t in kinds.types], schema=kinds)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        size, last = 0, None
        for batch in batches:
            for row in batch.to_pylist():
                key = (row["anchor"], row["part"])
                # Within a transform rows must stand in the order of documents, so parts of one anchor never meet.
                if held and key != last and (size > TRANSFORMED or key[0] == last[0]):
                    yield transform(held)
                    held, size = [], 0
                held.append(row)
                size += len(row["bytes"])
                last = key
        if held:
            yield transform(held)

    return (
        pieces.repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part", "doc_id", "start")
        .mapInArrow(compare, f"{SPAN}, digest binary")
    )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte ranges to remove: ``doc_id, from_byte, to_byte``; they may overlap."""
    docs = id_and_text(docs).where("text IS NOT NULL AND doc_id IS NOT NULL")
    shared = _anchors(docs).groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    pieces = stored(_pieces(docs).join(shared, "anchor", "left_semi"), "repeated-anchors")
    kinds = stored(
        pieces.groupBy("anchor", "content").agg(
            F.min(F.struct("doc_id", "start", "starts")).alias("first"),
            F.count(F.lit(1)).alias("n"),
            F.max("again").alias("again"),
        ),
        "distinct-pieces",
    )
    later = F.struct("doc_id", "start", "starts") != F.col("first")
    copies = (
        pieces.join(kinds.where("n > 1").drop("n", "again"), ["anchor", "content"])
        .where(later)
        .select("doc_id", F.col("start").alias("from_byte"), (F.col("start") + F.col("starts") + MIN_LENGTH - 1).alias("to_byte"))
    )
    unlike = (
        kinds.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("kinds"), F.max("again").alias("again"))
        .where("kinds > 1 OR again")
        .select("anchor", F.ceil(F.col("kinds") / TOGETHER).alias("parts"))
    )
    dealt = (
        kinds.join(unlike, "anchor")
        .select("anchor", "parts", "first.*")
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.col("parts")))
    )
    compared = stored(_compare(_texts_of(dealt, docs)), "compared-pieces")
    left = compared.where("digest IS NOT NULL")
    place = F.struct("doc_id", "from_byte")
    again = (
        left.join(left.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "digest")
        .where(place != F.col("first"))
        .select("doc_id", "from_byte", "to_byte")
    )
    return copies.unionByName(compared.where("digest IS NULL").drop("digest")).unionByName(again)


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Maximal ranges that the spans cover; ranges that touch are one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted((s["from_byte"], s["to_byte"]) for s in spans or ()):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def without(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for span in spans for x in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def _with_spans(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with the list of spans to remove from each row as column ``name``."""
    row = free_name(docs, "row")
    numbered = with_row_number(docs, row)
    spans = (
        repeated_spans(numbered.select(F.col(row).alias("doc_id"), "text"))
        .groupBy(F.col("doc_id").alias(row))
        .agg(F.collect_list(F.struct("from_byte", "to_byte")).alias(name))
    )
    return numbered.join(spans, row, "left").select(*docs.columns, name)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; every row stays.

    A character that loses one of its bytes goes as a whole.
    """
    schema, spans = docs.schema, free_name(docs, "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                pairs = zip(part.column("text").to_pylist(), part.column(spans).to_pylist(), strict=True)
                texts = [without(x.encode(), merged(s)).decode(errors="ignore") if x and s else x for x, s in pairs]
                columns = [pa.array(texts, pa.string()) if f.name == "text" else part.column(f.name) for f in schema]
                yield pa.record_batch(columns, schema.names)

    return _with_spans(docs, spans).mapInArrow(cut, schema)


def passage_report(docs: DataFrame) -> DataFrame:
    """What is removed from each text and the SHA-256 of the bytes that stay.

    Columns: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.
    """
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, texts, lists in rows_of(batch):
                rows = []
                for doc_id, text, found in zip(doc_ids, texts, lists, strict=True):
                    data, spans = (text or "").encode(), merged(found)
                    kept = without(data, spans)
                    rows.append((doc_id, len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()))
                yield pa.record_batch([pa.array(c) if i else pa.array(c, pa.int64()) for i, c in enumerate(zip(*rows, strict=True))], names)

    return _with_spans(id_and_text(docs), "spans").mapInArrow(
        report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of ``documents`` and what stays without them."""
    return passage_report(read_table(spark, folder, "documents"))
