"""Joining documents whose word n-grams overlap, with PartEnum signatures.

Two sets of similar size whose Jaccard similarity reaches the threshold differ in
at most k elements.  The feature domain is split into parts, and each part into
smaller ones: with at most k differences some part has no more than one, and
leaving out one of its smaller parts leaves equal rests.  The sums of those rests
are a set's signatures, so every pair that qualifies shares one and no pair is
lost.

An empty rest would be shared by unrelated sets, so it makes no signature.  There are
more parts than needed instead, so that several of them have equal rests and a few may
be passed over.  A set with too many empty rests is split again in another way, until
one split leaves few enough; that is the first split in which either set of a pair has
few, and both have made it.

Sets that share signatures are told apart by parity bitmaps, whose distance never
exceeds the number of differing elements.  What passes is checked on the texts
themselves.  Only links that connect a group are checked and returned, not all of
its pairs, and equal sets are one from the start.

Defined cases: a text that is NULL or has no words has an empty set and links to
nothing, not even to other empty ones.  A text with fewer words than an n-gram is
one n-gram.  Rows without an id are left out; repeated ids have one result each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fulfilment.llm.common import free_name, id_and_text, mixed, odd_powers, read_table, rows_of, stored, with_row_number, word_hashes
from fulfilment.llm.components import components
from fulfilment.session import broadcast_if_small

#: Smaller parts in each part; a signature leaves out one of them.
SMALLER_PARTS = 2
#: Ways to split a set before its empty rests make signatures after all.  Hardly any
#: set gets that far at similarities of 0.8 and more.
SPLITS = 32
#: Sets with one signature that a task compares at once.
COMPARED = 4096
#: Elements of sets that a task holds at once, about, when it compares the sets themselves.
COMPARED_ELEMENTS = 4_000_000
#: Ids that may be sent to every task to pick out texts; more are joined by shuffling.
BROADCAST_ROWS = 1_000_000

#: Words are parted by blanks, tabs and line breaks only.
_IN_WORD = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct n-grams of ``words`` words in a text.

    A-Z count as a-z; words are parted by blanks, tabs and line breaks only.
    """
    hashes = word_hashes((text or "").encode().translate(_LOWER), _IN_WORD)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    grams = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(grams)]
    grams = np.sort(mixed(grams))
    first = np.ones(len(grams), bool)
    np.not_equal(grams[1:], grams[:-1], out=first[1:])
    return grams[first]


def parity(elements: np.ndarray) -> bytes:
    """A bit for each residue: whether an odd number of elements has it.

    There is at least one bit for an element, and their number is a power of two.
    """
    bits = 64 << max(0, (len(elements) - 1).bit_length() - 6)
    odd = np.bincount((elements % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def folded(bitmap: bytes, size: int) -> np.ndarray:
    """A parity bitmap brought down to ``size`` bytes; distances can only shrink."""
    return np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, size // 8), axis=0)


@cache
def spare_parts(smallest: int, most: int) -> int:
    """How many parts a band has beyond those that its differences call for.

    The number makes for the fewest signatures in the smallest sets of the band,
    where empty rests are most frequent: more parts mean more signatures, fewer
    mean more splits.
    """
    needed = most // 2 + 1

    def cost(spare: int) -> float:
        parts = needed + spare
        empty = parts * SMALLER_PARTS * math.exp(-smallest * (SMALLER_PARTS - 1) / (parts * SMALLER_PARTS))
        again = math.erfc((spare + 0.5 - empty) / math.sqrt(2 * empty + 1e-9)) / 2
        return parts / max(1 - again, 1 / SPLITS)

    return min((needed * i // 50 for i in range(51)), key=cost)


@dataclass(frozen=True)
class Threshold:
    """Similarity of at least ``part / whole``, over n-grams of ``words`` words."""

    part: int
    whole: int
    words: int

    def differences(self, sizes: np.ndarray | int) -> np.ndarray | int:
        """The most differing elements of a qualifying pair with that many elements."""
        return (self.whole - self.part) * sizes // (self.whole + self.part)

    def bands(self, size: int) -> list[tuple[int, int, int]]:
        """The bands of pairs that a set may belong to, by the size of the smaller set.

        For each, its number, the smallest size and the most differing elements.
        """
        found = []
        below, upper, band = 0, 1, 0
        while below < size:
            partner = upper * self.whole // self.part
            if size <= partner:
                found.append((band, below + 1, self.differences(upper + partner)))
            below, upper, band = upper, max(upper + 1, partner), band + 1
        return found

    def signatures(self, elements: np.ndarray) -> np.ndarray:
        out = []
        for band, smallest, most in self.bands(len(elements)):
            if not most:
                continue  # only equal sets qualify
            spare = spare_parts(smallest, most)
            parts = most // 2 + 1 + spare
            low = (elements & np.uint64(0xFFFFFFFF)).astype(float)
            middle = ((elements >> np.uint64(8)) & np.uint64(0xFFFFFFFF)).astype(float)
            for split in range(SPLITS):
                places = mixed(elements + np.uint64(split)) if split else elements
                cells = ((places >> np.uint64(32)) * np.uint64(parts * SMALLER_PARTS) >> np.uint64(32)).astype(np.int64)
                sums = np.bincount(cells, low, parts * SMALLER_PARTS).astype(np.uint64)
                sums += np.bincount(cells, middle, parts * SMALLER_PARTS).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                rests = _rests(sums, parts)
                filled = _rests(np.bincount(cells, minlength=parts * SMALLER_PARTS), parts) > 0
                place = np.arange(len(rests), dtype=np.uint64) + np.uint64(band << 32 | split << 48)
                signed = mixed(rests + mixed(place))
                few = np.count_nonzero(~filled.reshape(parts, SMALLER_PARTS).all(axis=1)) <= spare
                out.append(signed[filled] if few or split < SPLITS - 1 else signed)
                if few:
                    break
        return np.concatenate(out).view(np.int64) if out else np.zeros(0, np.int64)


def _rests(cells: np.ndarray, parts: int) -> np.ndarray:
    """For each smaller part, the sum of the others in its part."""
    cells = cells.reshape(parts, SMALLER_PARTS)
    return (cells.sum(axis=1, keepdims=True) - cells).ravel()


def set_id(elements: np.ndarray) -> int:
    """One number for equal sets."""
    weights = odd_powers(len(elements))[0][: len(elements)]
    return int(mixed(np.array([(elements * weights).sum() + np.uint64(len(elements))], np.uint64)).view(np.int64)[0])


def _describe(docs: DataFrame, t: Threshold) -> DataFrame:
    """``doc_id, n_shingles, set_id, parity``; an empty set has no id."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, texts in rows_of(batch):
                sets = [shingles(x, t.words) for x in texts]
                columns = [
                    pa.array(doc_ids, pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([parity(s) for s in sets], pa.binary()),
                ]
                yield pa.record_batch(columns, ["doc_id", "n_shingles", "set_id", "parity"])

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, set_id long, parity binary")


def _signatures(docs: DataFrame, t: Threshold) -> DataFrame:
    """``signature, set_id``; a set that a task meets again is passed over."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = set()
        for batch in batches:
            for _, texts in rows_of(batch):
                found = [(np.zeros(0, np.int64), 0)]
                for elements in (shingles(x, t.words) for x in texts):
                    if len(elements) and (own := set_id(elements)) not in met:
                        met.add(own)
                        found.append((t.signatures(elements), own))
                owners = np.repeat(np.array([own for _, own in found]), [len(s) for s, _ in found])
                yield pa.record_batch([pa.array(np.concatenate([s for s, _ in found])), pa.array(owners)], ["signature", "set_id"])

    return docs.mapInArrow(sign, "signature long, set_id long")


def connect(sizes: np.ndarray, bitmaps: list[bytes], t: Threshold) -> list[tuple[int, int]]:
    """Pairs that the bitmaps can't rule out, as positions.

    Only as many as connect what belongs together: each member found is compared with
    those not reached yet.
    """
    width = min(map(len, bitmaps))
    bits = np.stack([folded(b, width) for b in bitmaps])
    out, waiting = [], np.arange(len(sizes))
    reached: list[int] = []
    while len(waiting):
        if reached:
            i = reached.pop()
        else:
            i, waiting = int(waiting[0]), waiting[1:]
        near = np.bitwise_count(bits[waiting] ^ bits[i]).sum(axis=1) <= t.differences(sizes[waiting] + sizes[i])
        hits = waiting[near].tolist()
        out += [(i, j) for j in hits]
        reached += hits
        waiting = waiting[~near]
    return out


def similar(x: np.ndarray, y: np.ndarray, t: Threshold) -> bool:
    """Whether two sets really reach the threshold."""
    common = len(np.intersect1d(x, y, assume_unique=True))
    return t.whole * common >= t.part * (len(x) + len(y) - common)


def join_labels(sets: list[np.ndarray], labels: list[int], t: Threshold) -> list[tuple[int, int]]:
    """Similar pairs, as positions, that connect all labels which similar pairs connect.

    Pairs whose labels are already connected are passed over, so there are fewer pairs
    than labels.
    """
    sizes = np.array([len(s) for s in sets])
    bitmaps = [parity(s) for s in sets]
    width = min(map(len, bitmaps))
    bits = np.stack([folded(b, width) for b in bitmaps])
    label = np.unique(np.array(labels), return_inverse=True)[1]
    out = []
    for i in range(len(sets) - 1):
        others = np.arange(i + 1, len(sets))
        others = others[label[others] != label[i]]
        near = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1) <= t.differences(sizes[others] + sizes[i])
        for j in others[near].tolist():
            if label[j] != label[i] and similar(sets[i], sets[j], t):
                out.append((i, j))
                label[label == label[j]] = label[i]
    return out


def _candidates(members: DataFrame, t: Threshold) -> DataFrame:
    """Pairs ``a, b`` of sets to check, from groups with one signature and block."""

    def pairs(rows: list[dict]) -> Iterator[tuple[int, int]]:
        found = connect(np.array([r["n_shingles"] for r in rows]), [r["parity"] for r in rows], t)
        for i, j in found:
            a, b = rows[i]["set_id"], rows[j]["set_id"]
            yield min(a, b), max(a, b)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            found: set[tuple[int, int]] = set()
            for row in batch.to_pylist():
                if held and (row["signature"], row["block"]) != (held[0]["signature"], held[0]["block"]):
                    found.update(pairs(held))
                    held = []
                held.append(row)
            yield pa.record_batch([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], ["a", "b"])
        if held:
            last = list(pairs(held))
            yield pa.record_batch([pa.array([p[i] for p in last], pa.int64()) for i in (0, 1)], ["a", "b"])

    return (
        members.repartition("signature", "block")
        .sortWithinPartitions("signature", "block", "set_id")
        .mapInArrow(compare, "a long, b long")
        .distinct()
    )


def _checked(pairs: DataFrame, sets: DataFrame, docs: DataFrame, t: Threshold) -> DataFrame:
    """``a, b, linked``: whether the sets of each pair are really similar."""
    ends = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    wanted = stored(ends.join(sets, "set_id").select("set_id", "doc_id"), "sets-to-check")
    texts = stored(docs.join(broadcast_if_small(wanted, BROADCAST_ROWS), "doc_id").dropDuplicates(["set_id"]).select("set_id", "text"), "similar-texts")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, left, right in rows_of(batch, 64):
                linked = []
                for x, y in zip(left, right, strict=True):
                    linked.append(similar(shingles(x, t.words), shingles(y, t.words), t))
                yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(linked, pa.bool_())], ["a", "b", "linked"])

    sides = [texts.select(F.col("set_id").alias(k), F.col("text").alias(f"text_{k}")) for k in ("a", "b")]
    joined = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b")
    return stored(joined.mapInArrow(check, "a long, b long, linked boolean"), "checked-pairs")


def _further_links(pairs: DataFrame, links: DataFrame, sets: DataFrame, docs: DataFrame, t: Threshold) -> DataFrame:
    """Links ``a, b`` that the first ones leave out, where checked ``pairs`` turned out not to be linked.

    All sets that may be similar hang together by ``pairs``.  So each such group is
    compared as a whole, every set once and not once per signature, and only links that
    connect what the first ones left apart are returned.  Large groups are compared
    part against part, each pair of parts in a block.
    """
    may_be = components(pairs.select("a", "b")).withColumnsRenamed({"node": "set_id", "component": "cluster"})
    are = components(links).withColumnsRenamed({"node": "set_id", "component": "label"})
    labelled = stored(
        may_be.join(are, "set_id", "left").withColumn("label", F.coalesce("label", "set_id")).join(sets.select("set_id", "doc_id", "n_shingles"), "set_id"),
        "labelled-sets",
    )
    # A pair's only link has been checked; a group with one label has none to add.
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / (COMPARED // 4), F.sum("n_shingles") / COMPARED_ELEMENTS))
    apart = (
        labelled.groupBy("cluster")
        .agg(parts.alias("parts"), F.count(F.lit(1)).alias("n"), F.min("label").alias("least"), F.max("label").alias("most"))
        .where("n > 2 AND least < most")
    )
    own = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    wanted = stored(labelled.join(apart.select("cluster", "parts"), "cluster").select("doc_id", "set_id", "cluster", "label", "parts", own.alias("own")), "sets-to-join")
    block = F.least("own", "other") * F.col("parts") + F.greatest("own", "other")
    dealt = (
        docs.join(broadcast_if_small(wanted, BROADCAST_ROWS), "doc_id")
        .dropDuplicates(["set_id"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("cluster", block.alias("block"), "set_id", "label", "text")
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, group in groupby(rows, key=lambda row: row[:2]):
            ids, labels, members = zip(*((own, label, shingles(text, t.words)) for _, _, own, label, text in group), strict=True)
            found = [(ids[i], ids[j]) for i, j in join_labels(list(members), list(labels), t)]
            yield pa.record_batch([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return stored(dealt.repartition("cluster", "block").sortWithinPartitions("cluster", "block").mapInArrow(join, "a long, b long"), "further-links")


def similar_documents(docs: DataFrame, t: Threshold) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of each document.

    The component is the smallest id that links lead to, the document's own
    included.
    """
    docs = id_and_text(docs).where("doc_id IS NOT NULL")
    described = stored(_describe(docs, t), "shingle-sets")
    sets = stored(
        described.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"), F.min("parity").alias("parity")),
        "distinct-sets",
    )
    order = Window.partitionBy("signature").orderBy("set_id")
    members = stored(
        _signatures(docs, t)
        .withColumns({"before": F.lag("set_id").over(order), "after": F.lead("set_id").over(order)})
        .where("before <> set_id OR (before IS NULL AND after IS NOT NULL)")
        .select("signature", "set_id"),
        "shared-signatures",
    )
    # Many signatures are shared by the same sets; one of them is enough.
    groups = (
        members.groupBy("signature")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("set_id").cast("decimal(20,0)")).alias("who"), F.min("set_id").alias("least"))
        .where("n > 1")
        .groupBy("n", "who", "least")
        .agg(F.min("signature").alias("signature"))
        .withColumn("parts", F.ceil(F.col("n") / (COMPARED // 2)))
    )
    own = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    # A group in several parts is compared part against part, each pair of parts in a block.
    dealt = stored(
        members.join(groups.select("signature", "parts"), "signature")
        .select("signature", "set_id", "parts", own.alias("own"), other.alias("other"))
        .select("signature", "set_id", (F.least("own", "other") * F.col("parts") + F.greatest("own", "other")).alias("block")),
        "signature-blocks",
    )
    bitmaps = sets.select("set_id", "n_shingles", "parity")
    pairs = stored(_candidates(dealt.join(bitmaps, "set_id"), t), "similar-pairs")
    checked = _checked(pairs, sets, docs, t)
    links = checked.where("linked").select("a", "b")
    if not checked.where("NOT linked").isEmpty():
        # A group held together by a pair that isn't linked may have other links.
        links = links.unionByName(_further_links(checked, links, sets, docs, t))
    groups_of = components(links).select(F.col("node").alias("set_id"), "component")
    classes = sets.select("set_id", "doc_id").join(groups_of, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    heads = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = classes.join(heads, "component").select("set_id", "component_id")
    return described.join(found, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


#: Near duplicates: four fifths of all five-word sequences.
NEAR_DUPLICATE = Threshold(4, 5, 5)
#: The join's own setting.
SIMILAR = Threshold(85, 100, 4)


def drop_near_duplicates(docs: DataFrame, t: Threshold = NEAR_DUPLICATE) -> DataFrame:
    """``docs`` without the rows that an earlier similar one stands for.

    Rows are in the order of their ids, those without an id last.  Rows that share an
    id are judged each by its own text, and of identical rows one stays.
    """
    row = free_name(docs, "row")
    numbered = with_row_number(docs, row)
    found = similar_documents(numbered.select(F.col(row).alias("doc_id"), "text"), t)
    dropped = found.where("component_id <> doc_id").select(F.col("doc_id").alias(row))
    return numbered.join(dropped, row, "left_anti").select(*docs.columns)


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` linked by 85 % common four-word sequences."""
    return similar_documents(read_table(spark, folder, "documents"), SIMILAR)
