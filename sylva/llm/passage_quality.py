"""Document quality by attention over passages.

A text is a bag of passages of which only the document's label is known.  Every
passage is encoded, gated attention weighs the encodings, and their weighted
sum is scored; encoder, attention and score are learned together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from sylva.llm.textblocks import IS_SPACE, Texts, blocks, column_texts, sorted_unique, split_words
from sylva.llm.training import labelled_sample, positive_share

#: Documents of either class that the model is fitted on, at most.
SAMPLE_PER_CLASS = 1500
PASSAGE_WORDS = 64
HIDDEN = 12
#: Kinds of bytes whose share in a passage is a feature.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#*$%&<>", b"|", b"!?", b"0123456789", b".,;:", b"\n", b"/=@_{}[]\\",
         b" \t\r", bytes(range(128, 256)), b"abcdefghijklmnopqrstuvwxyz")
FEATURES = len(KINDS) + 4


def passage_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text index and features of every passage; a text without words has one passage of zeros."""
    n = len(texts.offsets) - 1
    words = split_words(texts, IS_SPACE)
    count = np.bincount(words.text, minlength=n)
    passages = np.maximum(1, -(-count // PASSAGE_WORDS))
    owner = np.repeat(np.arange(n), passages)
    out = np.zeros((len(owner), FEATURES))
    if not len(words.text):
        return owner, out
    place = np.arange(len(words.text)) - np.repeat(np.cumsum(count) - count, count)
    passage = (np.cumsum(passages) - passages)[words.text] + place // PASSAGE_WORDS
    new = np.flatnonzero(np.diff(passage, prepend=-1))
    at, start = passage[new], words.start[new]
    end = words.end[np.append(new[1:], len(passage)) - 1]
    size = (end - start).astype(float)
    for k, kind in enumerate(KINDS):
        member = np.zeros(256, np.int32)
        member[list(kind)] = 1
        total = np.concatenate([[0], np.cumsum(member[texts.data])])
        out[at, k] = np.sqrt((total[end] - total[start]) / size)
    n_words = np.bincount(passage, minlength=len(owner))[at]
    distinct = np.bincount(sorted_unique(passage, words.hash)[0], minlength=len(owner))[at]
    again = np.zeros(len(passage))
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (passage[1:] == passage[:-1])
    out[at, -4] = distinct / n_words
    out[at, -3] = np.bincount(passage, again, len(owner))[at] / n_words
    out[at, -2] = np.log(size / n_words)
    out[at, -1] = np.log1p(n_words) / 4
    return owner, out


class AttentionModel:
    """Gated attention over passages; parameters by name."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        self.p = {"encode": rng.normal(0, 0.3, (FEATURES, HIDDEN)), "shift": np.zeros(HIDDEN),
                  "look": rng.normal(0, 0.3, (HIDDEN, HIDDEN)), "gate": rng.normal(0, 0.3, (HIDDEN, HIDDEN)),
                  "weigh": rng.normal(0, 0.3, HIDDEN), "out": rng.normal(0, 0.3, HIDDEN), "bias": np.zeros(1)}

    def forward(self, owner: np.ndarray, features: np.ndarray) -> dict[str, np.ndarray]:
        """All intermediate values; ``owner`` is sorted and has every document."""
        p, first = self.p, np.flatnonzero(np.diff(owner, prepend=-1))
        x = (features - self.mean) / self.scale
        h = np.tanh(x @ p["encode"] + p["shift"])
        look, gate = np.tanh(h @ p["look"]), 1 / (1 + np.exp(-(h @ p["gate"])))
        a = np.exp(np.clip((look * gate) @ p["weigh"], -30, 30))
        a /= np.add.reduceat(a, first)[owner]
        z = np.add.reduceat(a[:, None] * h, first)
        return {"x": x, "h": h, "look": look, "gate": gate, "a": a, "z": z, "logit": z @ p["out"] + p["bias"]}

    def gradient(self, owner: np.ndarray, v: dict[str, np.ndarray], label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss."""
        p = self.p
        error = (1 / (1 + np.exp(-v["logit"])) - label) / len(label)
        dz = np.outer(error, p["out"])[owner]
        pull = v["a"] * ((v["h"] - v["z"][owner]) * dz).sum(1)
        dlook = np.outer(pull, p["weigh"]) * v["gate"] * (1 - v["look"]**2)
        dgate = np.outer(pull, p["weigh"]) * v["look"] * v["gate"] * (1 - v["gate"])
        dh = (v["a"][:, None] * dz + dlook @ p["look"].T + dgate @ p["gate"].T) * (1 - v["h"]**2)
        return {"encode": v["x"].T @ dh, "shift": dh.sum(0), "look": v["h"].T @ dlook, "gate": v["h"].T @ dgate,
                "weigh": pull @ (v["look"] * v["gate"]), "out": v["z"].T @ error, "bias": error.sum(keepdims=True)}


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in blocks(column_texts(batch.column("text"))):
            owner, features = passage_features(texts)
            ends = np.searchsorted(owner, np.arange(len(texts.offsets)))
            yield pa.RecordBatch.from_arrays([
                batch.column("label").slice(first, len(ends) - 1),
                pa.ListArray.from_arrays(pa.array((ends * FEATURES).astype(np.int32)), pa.array(features.ravel()))],
                ["label", "features"])


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
                per_class: int = SAMPLE_PER_CLASS, steps: int = 400) -> AttentionModel:
    """Fit encoder, attention and score on a bounded, balanced sample of labelled documents.

    The bias is then set back to the true share of label 1.  Without labels
    every document gets the score 0.5.
    """
    rows = labelled_sample(docs, labels, label_col, per_class).mapInArrow(
        _sample_features, "label int, features array<double>").toArrow().combine_chunks()
    label = np.array(rows.column("label").to_pylist(), float)
    model = AttentionModel(np.zeros(FEATURES), np.ones(FEATURES))
    if not len(label):
        model.p["out"][:] = 0
        return model
    bags = [np.asarray(x, float).reshape(-1, FEATURES) for x in rows.column("features").to_pylist()]
    owner, features = np.repeat(np.arange(len(bags)), [len(b) for b in bags]), np.concatenate(bags)
    model = AttentionModel(features.mean(0), features.std(0) + 0.05)
    first, second = ({k: np.zeros_like(x) for k, x in model.p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for k, g in model.gradient(owner, model.forward(owner, features), label).items():
            g = g + 1e-4 * model.p[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            model.p[k] = model.p[k] - 0.02 * first[k] / (1 - 0.9**step) / (
                np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    true, seen = positive_share(labels, label_col), (label.sum() + 1) / (len(label) + 2)
    model.p["bias"] = model.p["bias"] + np.log(true / (1 - true)) - np.log(seen / (1 - seen))
    return model


def score_quality(docs: DataFrame, model: AttentionModel, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability of label 1; all other columns are kept.

    A null, empty or blank text scores as a single passage of zero counts.  An
    existing column ``score`` is replaced.
    """
    kept = docs.drop("score")
    names, at = kept.columns, kept.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = [model.forward(*passage_features(texts))["logit"]
                      for _, texts in blocks(column_texts(batch.column(at)))]
            score = 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *logits]), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*names, "score"])

    return kept.mapInArrow(run, StructType([*kept.schema, StructField("score", DoubleType())]))
