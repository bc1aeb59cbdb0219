"""Toxic documents and the sentences that make them so, learned from document labels.

Only documents are labelled, not sentences (multiple-instance learning).  A
logistic model scores every sentence, and a document is toxic unless all its
sentences are clean: its score is the noisy-or, 1 - prod(1 - p), of theirs.
The model is trained through that formula on the document labels, so it
learns which sentences carry them.

Features are words and their beginnings, so inflected forms share evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.batches import Texts, mix, range_hashes, slices, words
from cadenza.sources.tables import read_table

# Documents that the model is fitted on, at most on average: a random share of the labelled ones.
FIT_DOCUMENTS = 20_000
# Lengths in bytes of the word beginnings that are features besides the whole word.
BEGINNINGS = (4, 5, 6, 7, 8)
BITS = 20
_LETTERS = np.ones(256, dtype=bool)
_LETTERS[list(b"abcdefghijklmnopqrstuvwxyz0123456789'")] = False
_LETTERS[128:] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Bytes that end a sentence.
_STOPS = np.zeros(256, dtype=bool)
_STOPS[list(b".!?\n")] = True


class Model(NamedTuple):
    """Weights by feature number (zero for most) and the score of a sentence without any."""

    weights: np.ndarray
    bias: float


def features(t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(feature number, sentence, document) of every feature in a slice; sentences are numbered through it."""
    t = t._replace(data=_LOWER[t.data])
    w = words(t, _LETTERS)
    stops = np.cumsum(_STOPS[t.data])
    sentence = stops[w.start] + w.doc if len(w.start) else w.start
    numbers, owners, docs = [], [], []
    for length in (None, *BEGINNINGS):
        has = slice(None) if length is None else np.flatnonzero(w.end - w.start > length)
        end = w.end[has] if length is None else w.start[has] + length
        hashed = mix(range_hashes(t.data, w.start[has], end) + np.uint64(length or 0))
        numbers.append((hashed >> np.uint64(64 - BITS)).astype(np.int64))
        owners.append(sentence[has])
        docs.append(w.doc[has])
    return np.concatenate(numbers), np.concatenate(owners), np.concatenate(docs)


def sentence_scores(t: Texts, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, sentence, log-odds) of the sentences that have a weighted feature.

    A feature counts once in a sentence.
    """
    number, sentence, doc = features(t)
    hit = model.weights[number] != 0
    number, sentence, doc = number[hit], sentence[hit], doc[hit]
    _, once = np.unique(sentence * (1 << BITS) + number, return_index=True)
    number, sentence, doc = number[once], sentence[once], doc[once]
    _, first, which = np.unique(sentence, return_index=True, return_inverse=True)
    odds = model.bias + np.bincount(which, weights=model.weights[number], minlength=len(first))
    return doc[first], sentence[first], odds


def noisy_or(doc: np.ndarray, odds: np.ndarray, n: int, bias: float) -> np.ndarray:
    """1 - prod(1 - p) over the scored sentences of each of ``n`` documents.

    All sentences without a weighted feature count together as one.
    """
    clean = np.bincount(doc, weights=np.logaddexp(0, odds), minlength=n) + np.logaddexp(0, bias)
    return -np.expm1(-clean)


def fit_model(texts: pa.Array, toxic: np.ndarray, least: int = 3, steps: int = 300, rate: float = 0.5, decay: float = 1e-4) -> Model:
    """Fit by gradient descent (Adam) on the noisy-or likelihood of the document labels.

    Features in fewer than ``least`` toxic documents, or not clearly more
    frequent in toxic documents than in others, keep a zero weight.  Without
    labels of both kinds, every document scores the share of toxic ones.
    """
    n_toxic, n = int(toxic.sum()), len(toxic)
    share = (n_toxic + 0.5) / (n + 1)
    prior = float(np.log(share / (1 - share)))
    size = 1 << BITS
    if not 0 < n_toxic < n:
        return Model(np.zeros(size), prior)
    seen = np.zeros((2, size))
    for t in slices(texts):
        number, _, doc = features(t)
        pairs = np.unique(doc * size + number)
        label = toxic[t.first + pairs // size]
        for k in (0, 1):
            seen[k] += np.bincount(pairs[label == k] % size, minlength=size)
    # How far the count in toxic documents lies above what chance gives, in standard deviations.
    expected = (seen[0] + seen[1]) * n_toxic / n
    used = np.flatnonzero((seen[1] >= least) & (seen[1] - expected > 4 * np.sqrt(expected)) & (seen[1] > 2 * expected))
    marked = Model(np.isin(np.arange(size), used).astype(float), 0.0)
    docs, sentences, numbers, at = [], [], [], 0
    for t in slices(texts):
        number, sentence, doc = features(t)
        hit = marked.weights[number] != 0
        _, once = np.unique(sentence[hit] * size + number[hit], return_index=True)
        docs.append(doc[hit][once] + t.first)
        numbers.append(number[hit][once])
        sentences.append(sentence[hit][once] + at)
        at += int(sentence.max(initial=0)) + 1
    doc, number = np.concatenate(docs), np.searchsorted(used, np.concatenate(numbers))
    _, first, sentence = np.unique(np.concatenate(sentences), return_index=True, return_inverse=True)
    of = doc[first]
    theta, m, v = np.zeros(len(used) + 1), np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    theta[-1] = prior
    for step in range(1, steps + 1):
        weights, bias = theta[:-1], theta[-1]
        odds = bias + np.bincount(sentence, weights=weights[number], minlength=len(of))
        p = np.clip(noisy_or(of, odds, n, bias), 1e-9, 1 - 1e-9)
        # d loss / d odds of a sentence: its own chance, scaled by how wrong its document is.
        wrong = np.where(toxic == 1, -(1 - p) / p, 1.0)
        slope = wrong[of] / (1 + np.exp(-odds))
        gradient = np.append(np.bincount(number, weights=slope[sentence], minlength=len(used)), slope.sum() + wrong.sum() / (1 + np.exp(-bias))) / n
        gradient[:-1] += decay * weights
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        theta -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8) * (1 - step / steps) ** 0.5
    weights = np.zeros(size)
    weights[used] = theta[:-1]
    return Model(weights, float(theta[-1]))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit on all rows of the partition; the model leaves as ``feature, weight`` rows, the bias as feature -1."""
    rows = list(batches)
    texts = pa.concat_arrays([pa.array([], pa.large_string()), *(b["text"].cast(pa.large_string()) for b in rows)])
    model = fit_model(texts, np.concatenate([np.zeros(0, dtype=np.int32), *(b["toxic"].to_numpy() for b in rows)]))
    used = np.flatnonzero(model.weights)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(model.weights[used], model.bias))], ["feature", "weight"])


def train(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> Model:
    """A model fitted on about ``fit_documents`` random labelled documents, by one task.

    ``labels`` has ``doc_id`` and ``toxic``; NULL labels are left out, and of
    contradicting ones the higher counts.  The chosen labels are few enough
    to broadcast, so the documents are not moved to find them.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, fit_documents / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < share * 1_000_000)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "toxic")
    model = rows.repartition(1).mapInArrow(_fit, "feature bigint, weight double").collect() if share else []
    weights, bias = np.zeros(1 << BITS), 0.0
    for feature, weight in model:
        if feature < 0:
            bias = weight
        else:
            weights[feature] = weight
    return Model(weights, bias)


def _scorer(used: np.ndarray, values: np.ndarray, bias: float):
    """Adds ``score``, ``worst_sentence`` (its number) and ``worst_score`` to batches with a ``text`` column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << BITS)
        weights[used] = values
        model = Model(weights, bias)
        for batch in batches:
            for t in slices(batch["text"]):
                n = len(t.offsets) - 1
                doc, sentence, odds = sentence_scores(t, model)
                score = noisy_or(doc, odds, n, bias)
                order = np.lexsort((odds, doc))
                last = order[np.flatnonzero(np.r_[doc[order][1:] != doc[order][:-1], True])] if len(order) else order
                worst, chance = np.full(n, -1), np.full(n, 1 / (1 + np.exp(-bias)))
                stops = np.cumsum(_STOPS[t.data])
                before = np.r_[0, stops][t.offsets[:-1]] + np.arange(n)
                worst[doc[last]] = sentence[last] - before[doc[last]]
                chance[doc[last]] = 1 / (1 + np.exp(-odds[last]))
                part = batch.slice(t.first, n)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(score), pa.array(worst), pa.array(chance)],
                    [*part.schema.names, "score", "worst_sentence", "worst_score"],
                )

    return run


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and the place and score of the sentence that speaks most for it.

    Sentences are the parts between full stops, exclamation and question
    marks and line ends, numbered from 0; ``worst_sentence`` is -1 where no
    sentence has a telling word.  NULL and empty texts get the score of a text
    without telling words.  Existing columns of the three names are replaced.
    """
    docs = docs.drop("score", "worst_sentence", "worst_score")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    used = np.flatnonzero(model.weights)
    run = _scorer(used, model.weights[used], model.bias)
    return docs.mapInArrow(run, f"{schema}, score double, worst_sentence bigint, worst_score double")


def drop_toxic_rows(docs: DataFrame, model: Model, threshold: float) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their own columns as they are."""
    own = {c: f"__own_{c}" for c in ("score", "worst_sentence", "worst_score") if c in docs.columns}
    kept = score_toxicity(docs.withColumnsRenamed(own), model).where(F.col("score") < threshold)
    return kept.select(*(F.col(own.get(c, c)).alias(c) for c in docs.columns))


def held_out() -> Column:
    """Whether a document's label is kept from training: one third, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def score_documents(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """The toxicity score of every document; a third of the labels is held out from training."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    docs = docs.select("doc_id", "text")
    scored = score_toxicity(docs, train(docs, labels.where(~held_out())))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "worst_sentence", "worst_score"
    )
