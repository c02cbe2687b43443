"""Toxicity by weak supervision.

Many voters, each a lexicon of words or word beginnings, say whether a text
holds one of their terms.  A generative model estimates how often each voter
fires on toxic and on clean texts and how far voters repeat one another; its
posterior labels train the linear classifier that scores the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from sylva.llm.textblocks import (
    LOWER, U64, Texts, Words, blocks, column_texts, prefix_hash, range_hash, sorted_unique, split_words,
)
from sylva.llm.training import labelled_sample

#: Documents of either class that the voters and the classifier are fitted on, at most.
SAMPLE_PER_CLASS = 1500
#: Words that are insults in any context.
INSULTS = ("idiot", "moron", "scum", "stupid", "loser", "worthless", "pathetic", "disgusting", "trash", "imbecile")
#: Bytes of the word beginnings that serve as patterns beside whole words.
BEGINNINGS = (4, 5, 6)
LEXICON_VOTERS = 12
LABEL_TRUST = 0.95
NOT_LETTER = np.ones(256, bool)
NOT_LETTER[65:91] = NOT_LETTER[97:123] = NOT_LETTER[128:] = False


class ToxicityModel(NamedTuple):
    """Linear model over the presence of terms, sorted by hash."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


def text_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every word and word beginning, repeats included."""
    words: Words = split_words(texts, NOT_LETTER)
    running = prefix_hash(LOWER[texts.data])
    hashes, owners = [words.hash], [words.text]
    for size in BEGINNINGS:
        long = words.end - words.start > size
        hashes.append(range_hash(running, words.start[long], words.start[long] + size) ^ U64(size))
        owners.append(words.text[long])
    return np.concatenate(owners), np.concatenate(hashes)


def _sample_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in blocks(column_texts(batch.column("text"))):
            n = len(texts.offsets) - 1
            owner, term = sorted_unique(*text_terms(texts))
            bounds = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("label").slice(first, n),
                pa.ListArray.from_arrays(pa.array(bounds), pa.array(term.view(np.int64)))], ["label", "terms"])


def _cover(doc: np.ndarray, term: np.ndarray, label: np.ndarray, n_terms: int) -> list[int]:
    """Terms that hardly occur in clean texts, each explaining toxic texts that no earlier one does.

    Taking the widest term first keeps out the many words that one copied
    toxic text happens to use.
    """
    clean = np.bincount(term[label[doc] == 0], minlength=n_terms)
    allowed = clean <= max(1, 0.0005 * (label == 0).sum())
    open_docs, found = label == 1, []
    while True:
        gain = np.where(allowed, np.bincount(term[open_docs[doc]], minlength=n_terms) - 20 * clean, 0)
        best = int(gain.argmax())
        if gain[best] < 3:
            return found
        found.append(best)
        open_docs[doc[term == best]] = False


def _posterior(votes: np.ndarray, label: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability of toxicity under a two-class model of the voters.

    Alternates between the voters' firing rates in each class and the texts'
    posteriors.  The given label is one more voter, right in ``LABEL_TRUST`` of
    all cases.  Voters that agree beyond what the classes explain share their say.
    """
    given = (2 * label - 1) * np.log(LABEL_TRUST / (1 - LABEL_TRUST))
    belief = 1 / (1 + np.exp(-given))
    for _ in range(rounds):
        rates = [((w[:, None] * votes).sum(0) + a) / (w.sum() + 1) for w, a in ((belief, 0.5), (1 - belief, 0.01))]
        toxic, clean = (np.clip(r, 1e-6, 1 - 1e-6) for r in rates)
        rest = votes - belief[:, None] * toxic - (1 - belief)[:, None] * clean
        spread = np.sqrt((rest**2).mean(0)) + 1e-9
        repeat = np.clip((rest.T @ rest) / len(rest) / np.outer(spread, spread), 0, 1)
        say = 1 / np.maximum(1, repeat.sum(0))
        odds = given + votes @ (say * np.log(toxic / clean)) + (1 - votes) @ (say * np.log((1 - toxic) / (1 - clean)))
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic",
                 per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit voters, label model and classifier on a bounded sample of labelled documents.

    Without toxic examples only the built-in list of insults speaks.
    """
    sample = labelled_sample(docs, labels, label_col, per_class)
    rows = sample.mapInArrow(_sample_terms, "label int, terms array<long>").toArrow().combine_chunks()
    label = rows.column("label").to_numpy().astype(np.int64)
    given, _ = _known_insults()
    sizes = pc.list_value_length(rows.column("terms")).to_numpy()
    doc = np.repeat(np.arange(len(label), dtype=np.int32), sizes)
    flat = pc.list_flatten(rows.column("terms")).to_numpy().view(U64)
    del rows
    names, term = np.unique(np.concatenate([given, flat]), return_inverse=True)
    insults, term = term[:len(given)], term[len(given):]
    learned = [t for t in _cover(doc, term, label, len(names)) if t not in set(insults.tolist())]
    chosen = np.array([*insults.tolist(), *learned], np.int64)

    place = np.full(len(names), -1)
    place[chosen] = np.arange(len(chosen))
    held = np.zeros((len(label), len(chosen)))
    use = place[term] >= 0
    held[doc[use], place[term[use]]] = 1
    voter = np.concatenate([np.arange(len(insults)) % 3, 3 + np.arange(len(learned)) % LEXICON_VOTERS]).astype(int)
    votes = np.stack([held[:, voter == v].max(1, initial=0) for v in range(3 + LEXICON_VOTERS)], 1)
    target = _posterior(votes, label) if len(label) else np.zeros(0)

    weights, bias = np.full(len(chosen), 4.0), -3.0
    for _ in range(600 if len(label) else 0):
        error = 1 / (1 + np.exp(-(held @ weights + bias))) - target
        weights -= 2.0 * (held.T @ error / max(1, len(label)) + 1e-5 * (weights - 4))
        bias -= 2.0 * error.mean()
    order = np.argsort(names[chosen])
    return ToxicityModel(names[chosen][order], weights[order], float(bias))


def _known_insults() -> tuple[np.ndarray, np.ndarray]:
    texts = column_texts(pa.array(INSULTS))
    words = split_words(texts, NOT_LETTER)
    return words.hash, words.text


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is toxic; all other columns are kept.

    A null, empty or wordless text scores as one without any toxic term.  An
    existing column ``score`` is replaced.
    """
    kept = docs.drop("score")
    names, at = kept.columns, kept.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logit = np.full(len(batch), model.bias)
            for first, texts in blocks(column_texts(batch.column(at))):
                owner, term = text_terms(texts)
                found = np.minimum(np.searchsorted(model.terms, term), len(model.terms) - 1)
                hit = model.terms[found] == term
                owner, found = sorted_unique(owner[hit], found[hit])
                np.add.at(logit, owner + first, model.weights[found])
            score = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*names, "score"])

    return kept.mapInArrow(run, StructType([*kept.schema, StructField("score", DoubleType())]))
