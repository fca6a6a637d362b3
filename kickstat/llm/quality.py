"""A quality classifier that reads documents as bags of passages.

Only documents are labelled, but often a few passages decide.  Each passage of ``PASSAGE`` bytes is described by its mix of
character classes, how they follow each other, and how much its words repeat.  A small network encodes passages, gated
attention weighs them, and the weighted sum is scored (attention-based multiple-instance
learning).  The attention weights are learned from the document labels alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstat.llm.textblocks import Words, blocks, text_bytes, with_column

PASSAGE = 512
#: Passages of one document that training reads at most; scoring reads all.
BAG = 64
_CLASS = np.full(256, 9, np.int64)  # other symbols
for _k, _set in enumerate((b" ", b"\t\n\r\x0b\x0c", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,", b"!?", b"'\"()-:;", bytes(range(128, 256)))):
    _CLASS[list(_set)] = _k
_KINDS = 10
WIDTH = _KINDS * _KINDS + 4


def passages(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of all passages of a block of texts, and the n + 1 offsets of the texts; an empty text has one passage."""
    size = np.diff(starts)
    count = np.maximum(1, -(-size // PASSAGE))
    first = np.concatenate([[0], np.cumsum(count)])
    row = np.repeat(np.arange(len(size)), size)
    own = first[row] + (np.arange(len(data)) - starts[row]) // PASSAGE
    kind = _CLASS[data]
    before = np.concatenate([[0], kind[:-1]]) if len(kind) else kind
    before[starts[:-1][size > 0]] = 0
    x = np.zeros((first[-1], WIDTH), np.float32)
    length = np.bincount(own, minlength=first[-1])
    pairs = np.bincount(own * _KINDS * _KINDS + before * _KINDS + kind, minlength=first[-1] * _KINDS * _KINDS).reshape(-1, _KINDS * _KINDS)
    x[:, : _KINDS * _KINDS] = np.sqrt(pairs / np.maximum(length, 1)[:, None])
    words = Words(data, starts)
    if len(words.begin):
        keys, at = words.hashes(), own[words.begin]
        n = np.maximum(np.bincount(at, minlength=first[-1]), 1)
        again = np.concatenate([[False], (keys[1:] == keys[:-1]) & (at[1:] == at[:-1])])
        order = np.lexsort((keys, at))
        seen = np.concatenate([[False], (keys[order[1:]] == keys[order[:-1]]) & (at[order[1:]] == at[order[:-1]])])
        x[:, -4] = np.bincount(at, again, first[-1]) / n
        x[:, -3] = np.bincount(at[order], seen, first[-1]) / n
        x[:, -2] = np.log1p(np.bincount(at, words.end - words.begin, first[-1]) / n) / 4
    x[:, -1] = np.log1p(np.repeat(size, count)) / 12
    return x, first


class AttentionModel:
    """Gated attention over encoded passages, trained by Adam on the log loss of whole documents."""

    def __init__(self, hidden: int = 24, gate: int = 12, seed: int = 0):
        draw = np.random.default_rng(seed)
        shape = {"encode": (WIDTH, hidden), "tanh": (hidden, gate), "sigmoid": (hidden, gate), "weigh": (gate,), "score": (hidden,)}
        self.p = {k: draw.normal(0, s[0] ** -0.5, s).astype(np.float32) for k, s in shape.items()}
        self.p |= {"shift": np.zeros(hidden, np.float32), "bias": np.zeros(1, np.float32)}

    def forward(self, x: np.ndarray, first: np.ndarray) -> tuple:
        """Score of each document, whose passages are x[first[i]:first[i + 1]]."""
        p, row = self.p, np.repeat(np.arange(len(first) - 1), np.diff(first))
        code = np.tanh(x @ p["encode"] + p["shift"])
        left, right = np.tanh(code @ p["tanh"]), 1 / (1 + np.exp(-(code @ p["sigmoid"])))
        weight = np.exp((left * right) @ p["weigh"])
        weight /= np.add.reduceat(weight, first[:-1])[row]
        bag = np.add.reduceat(code * weight[:, None], first[:-1])
        return 1 / (1 + np.exp(-np.clip(bag @ p["score"] + p["bias"], -30, 30))), code, left, right, weight, bag, row

    def gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        p = self.p
        score, code, left, right, weight, bag, row = self.forward(x, first)
        error = (score - label) / len(label)
        to_bag = error[:, None] * p["score"]
        to_weight = np.einsum("ij,ij->i", code - bag[row], to_bag[row]) * weight
        to_gate = to_weight[:, None] * p["weigh"]
        to_left, to_right = to_gate * right * (1 - left**2), to_gate * left * right * (1 - right)
        to_code = (weight[:, None] * to_bag[row] + to_left @ p["tanh"].T + to_right @ p["sigmoid"].T) * (1 - code**2)
        return {"encode": x.T @ to_code, "shift": to_code.sum(0), "tanh": code.T @ to_left, "sigmoid": code.T @ to_right,
                "weigh": (left * right).T @ to_weight, "score": bag.T @ error, "bias": error.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], label: np.ndarray, epochs: int = 25, batch: int = 64, rate: float = 0.01) -> AttentionModel:
        draw, step = np.random.default_rng(1), 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for epoch in range(epochs):
            order = draw.permutation(len(bags))
            for own in np.array_split(order, -(-len(order) // batch)):
                first, step = np.concatenate([[0], np.cumsum([len(bags[i]) for i in own])]), step + 1
                for k, g in self.gradients(np.concatenate([bags[i] for i in own]), first, label[own]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    change = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
                    self.p[k] = (self.p[k] - rate * (1 - epoch / epochs) * change).astype(np.float32)
        return self


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 4000, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> AttentionModel:
    """Learn from labelled documents, ``sample`` at most (those with the smallest hash of their id).

    Labels other than 0 and 1 and null ids are left out, repeated labels count again.  With no labelled documents, the model is
    untrained.  Of a long text, training reads ``BAG`` passages spread over its length.
    """
    known = labels.filter(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("_id"), F.col(label).cast("double").alias("_label"))
    chosen = known.orderBy(F.xxhash64("_id"), "_id", "_label").limit(sample)
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).cast("string").alias("body")).join(F.broadcast(chosen), "_id")

    def describe(column: pa.Array) -> pa.Array:
        data, starts = text_bytes(column)
        out = []
        for a, b in blocks(starts):
            x, first = passages(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
            for i, j in zip(first[:-1], first[1:]):
                out.append(x[np.unique(np.linspace(i, j - 1, min(BAG, j - i)).astype(int))].tobytes())
        return pa.array(out, pa.binary())

    table = with_column(rows, "body", "bag", "binary", describe).select("_id", "_label", "bag").toArrow().sort_by([("_id", "ascending"), ("_label", "ascending")])
    bags = [np.frombuffer(b, np.float32).reshape(-1, WIDTH) for b in table["bag"].to_pylist()]
    model = AttentionModel()
    return model.fit(bags, table["_label"].to_numpy().astype(np.float32)) if bags else model


def score_quality(docs: DataFrame, model: AttentionModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to ``docs``, read from all passages of each text; null counts as empty.

    All rows and other columns are kept; a column named ``score`` is replaced.
    """

    def change(column: pa.Array) -> pa.Array:
        data, starts = text_bytes(column)
        parts = [model.forward(*passages(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a]))[0] for a, b in blocks(starts)]
        return pa.array(np.concatenate([np.zeros(0), *parts]).astype(np.float64))

    return with_column(docs, text, "score", "double", change)


def held_out(doc_id: str = "doc_id", folds: int = 5):
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out()))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
