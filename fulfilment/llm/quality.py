"""Document quality by attention-based multiple-instance learning.

A label says that a document is good or bad, not which part of it.  Each text is
a bag of passages; every passage is encoded by how its signs follow each other
and how much it repeats itself, a gated attention learns from the document
labels which passages matter, and the weighted sum of the passages is scored.  A
page of junk in a long text then counts for more than its length.

Defined cases: a NULL or empty text is one empty passage and is scored like any
other.  Without any label to learn from every score is 0.5, and with labels of
one kind only the scores lean to that kind.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulfilment.llm.common import held_out, id_and_text, read_table, rows_of

#: Bytes in a passage; the last one of a text may be shorter.
PASSAGE = 512
#: Labelled documents that the model is fitted on.
TRAINING_TEXTS = 4_000
HIDDEN = 24
STEPS = 400

#: Signs that play the same part in a text; other ASCII signs and other bytes are two more kinds.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:", "!?", "'\"-()")
N_KINDS = len(KINDS) + 2
KIND_OF = bytes(
    next((k for k, signs in enumerate(KINDS) if chr(i) in signs), len(KINDS) + (i > 127)) for i in range(256)
)
FEATURES = N_KINDS * N_KINDS + 2
SKETCH = 4096


def encode_passages(text: str | None) -> np.ndarray:
    """One row per passage: shares of adjacent kinds, distinct trigrams, length."""
    data = (text or "").encode()
    count = max(1, -(-len(data) // PASSAGE))
    out = np.zeros((count, FEATURES), np.float32)
    if len(data) < 3:
        return out
    kinds = np.frombuffer(data.translate(KIND_OF), np.uint8).astype(np.int32)
    passage = np.arange(len(data), dtype=np.int32) // PASSAGE
    pairs = passage[1:] * (N_KINDS * N_KINDS) + kinds[:-1] * N_KINDS + kinds[1:]
    sizes = np.bincount(passage, minlength=count)[:, None].astype(np.float32)
    out[:, :-2] = np.bincount(pairs, minlength=count * N_KINDS * N_KINDS).reshape(count, -1) / sizes
    signs = np.frombuffer(data, np.uint8).astype(np.int32)
    trigrams = (signs[:-2] * 961 + signs[1:-1] * 31 + signs[2:]) % SKETCH
    seen = np.zeros((count, SKETCH), bool)
    seen[passage[2:], trigrams] = True
    out[:, -2] = seen.sum(axis=1) / sizes[:, 0]
    out[:, -1] = sizes[:, 0] / PASSAGE
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Gated attention over passages: ``parts`` holds its learned arrays."""

    middle: np.ndarray
    spread: np.ndarray
    parts: dict[str, np.ndarray] = field(default_factory=dict)

    def forward(self, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for passages whose documents begin at ``starts``."""
        p = self.parts
        bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(passages))))
        code = np.maximum(passages @ p["encode"] + p["shift"], 0)
        look, gate = np.tanh(code @ p["look"]), _sigmoid(code @ p["gate"])
        heat = (look * gate) @ p["heat"]
        heat = np.exp(heat - np.maximum.reduceat(heat, starts)[bag])
        weight = heat / np.add.reduceat(heat, starts)[bag]
        pooled = np.add.reduceat(weight[:, None] * code, starts)
        score = _sigmoid(pooled @ p["score"] + p["bias"])
        return {"bag": bag, "code": code, "look": look, "gate": gate, "weight": weight, "pooled": pooled, "score": score}

    def gradients(self, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean cross-entropy."""
        p, f = self.parts, self.forward(passages, starts)
        bag, code, look, gate, weight = (f[k] for k in ("bag", "code", "look", "gate", "weight"))
        error = (f["score"] - labels) / len(labels)
        pooled = error[bag, None] * p["score"]
        worth = weight * (code * pooled).sum(axis=1)
        heat = worth - weight * np.add.reduceat(worth, starts)[bag]
        open_ = heat[:, None] * p["heat"]
        d_look = open_ * gate * (1 - look**2)
        d_gate = open_ * look * gate * (1 - gate)
        d_code = (weight[:, None] * pooled + d_look @ p["look"].T + d_gate @ p["gate"].T) * (code > 0)
        return {
            "encode": passages.T @ d_code,
            "shift": d_code.sum(axis=0),
            "look": code.T @ d_look,
            "gate": code.T @ d_gate,
            "heat": (look * gate).T @ heat,
            "score": f["pooled"].T @ error,
            "bias": error.sum(keepdims=True),
        }

    def predict(self, texts: Sequence[str | None]) -> np.ndarray:
        """How likely each text is a good one, from 0 to 1."""
        if not self.parts:
            return np.full(len(texts), 0.5)
        bags = [encode_passages(text) for text in texts]
        starts = np.cumsum([0, *(len(b) for b in bags[:-1])])
        return self.forward((np.concatenate(bags) - self.middle) / self.spread, starts)["score"].astype(float)


def fit(texts: Sequence[str | None], labels: Sequence[int], steps: int = STEPS, seed: int = 7) -> QualityModel:
    """Train on labelled documents with Adam, all of them in every step."""
    if not texts:
        return QualityModel(np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32))
    bags = [encode_passages(text) for text in texts]
    starts = np.cumsum([0, *(len(b) for b in bags[:-1])])
    passages = np.concatenate(bags)
    model = QualityModel(passages.mean(axis=0), passages.std(axis=0) + 0.01)
    passages = (passages - model.middle) / model.spread
    rng = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, HIDDEN), "look": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "heat": (HIDDEN,), "score": (HIDDEN,)}
    model.parts = {k: (rng.normal(size=s) / np.sqrt(s[0])).astype(np.float32) for k, s in shapes.items()}
    model.parts |= {"shift": np.zeros(HIDDEN, np.float32), "bias": np.zeros(1, np.float32)}
    target = np.asarray(labels, np.float32)
    mean = {k: np.zeros_like(v) for k, v in model.parts.items()}
    square = {k: np.zeros_like(v) for k, v in model.parts.items()}
    for step in range(1, steps + 1):
        for k, slope in model.gradients(passages, starts, target).items():
            slope = slope + 1e-4 * model.parts[k]
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.99 * square[k] + 0.01 * slope**2
            pace = 0.02 * (1 - step / (steps + 1))
            model.parts[k] = model.parts[k] - (
                pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
            ).astype(np.float32)
    return model


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> QualityModel:
    """Fit on up to ``most`` labelled documents that aren't held out.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(most)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").collect()
    return fit([r["text"] for r in rows], [r["quality"] for r in rows])


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` of every whole text."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, texts in rows_of(batch, 64):
                yield pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(model.predict(texts))], ["doc_id", "score"])

    return id_and_text(docs).mapInArrow(predict, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text of ``documents``, learned from two thirds of ``labels``."""
    docs = read_table(spark, folder, "documents")
    model = train(docs, read_table(spark, folder, "labels"))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
