"""Toxicity scores by non-negative positive-unlabelled learning.

Only confirmed toxic documents are trusted as labels; every other document may
be either.  The classifier is fitted on the risk that follows from that: with a
share ``prior`` of toxic documents,

    risk = prior * loss(toxic as toxic)
           + max(0, loss(unlabelled as clean) - prior * loss(toxic as clean))

The second part estimates the loss on clean documents.  It can't be negative, so
where it falls below zero a step is taken back up (the model has started to
learn single documents by heart).

The features are words and beginnings of words (which stand for all forms of a
word) that occur in a clearly larger share of the toxic documents than of the
unlabelled ones.  They are chosen twice, the second time against those unlabelled
documents that the first model takes for clean.  A document's score depends on which of
them it holds, not on its length, so a few words in a very long text count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

MAX_FIT_DOCUMENTS = 20_000  # toxic ones, chosen by a hash of doc_id
UNLABELLED_PER_TOXIC = 2  # some of them are toxic, so more are needed for as many clean ones
MAX_FEATURES = 512
MIN_TOXIC_DOCUMENTS = 3
MIN_TOXIC_SHARE = 0.05  # rarer words mark single documents and their copies
MIN_Z = 4.0
MIN_LIFT = 10  # times as large a share of the toxic documents as of the clean ones
LETTERS = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6, 7)  # letters; written with a hyphen behind them


def text_features(text: str | None) -> set[str]:
    """The distinct words of a text in lower case, and the beginnings of longer ones."""
    words = set(LETTERS.findall((text or "").lower()))
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in BEGINNINGS))


def list_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            found = [sorted(text_features(t.as_py())) for t in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.list_(pa.string()))], ["toxic", "words"])


@dataclass
class ToxicityModel:
    """Word weights and the bias of a logistic score."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        found = self.weights.keys() & text_features(text)
        return 1 / (1 + np.exp(-self.bias - sum(self.weights[w] for w in sorted(found))))

    def log_odds(self, words: Column) -> Column:
        """The score of a text with these distinct words, before it is brought between 0 and 1."""
        weights = F.map_from_arrays(F.array(*map(F.lit, self.weights)), F.array(*map(F.lit, self.weights.values())))
        return F.lit(self.bias) if not self.weights else F.aggregate(
            F.array_intersect(words, F.map_keys(weights)), F.lit(self.bias), lambda total, w: total + weights[w])


def fit_positive_unlabelled(toxic: np.ndarray, unlabelled: np.ndarray, prior: float,
                            steps: int = 400, rate: float = 0.05,
                            decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk (sigmoid loss, Adam steps)."""
    rows = np.vstack([toxic, unlabelled]).astype(np.float32)
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    p, u = rows[:len(toxic)], rows[len(toxic):]
    w = np.zeros(rows.shape[1])
    w[-1] = -1.0
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        sp, su = (1 / (1 + np.exp(-x @ w)) for x in (p, u))
        slope_p = p.T @ (sp * (1 - sp)) / len(p)
        slope_u = u.T @ (su * (1 - su)) / len(u)
        clean_risk = su.mean() - prior * sp.mean()
        clean_slope = slope_u - prior * slope_p
        slope = -clean_slope if clean_risk < 0 else clean_slope - prior * slope_p
        slope[:-1] += decay * w[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, prior: float | None = None,
                 max_documents: int = MAX_FIT_DOCUMENTS) -> ToxicityModel:
    """Fits the model on confirmed toxic documents beside unlabelled ones.

    ``labels`` has ``doc_id`` and ``toxic``; only its rows with a 1 are read.  At
    most ``max_documents`` of these documents take part, and at most
    ``UNLABELLED_PER_TOXIC`` times as many of all ``documents``, whatever their label.  ``prior`` is the toxic share of all
    documents; by default it is estimated (see :func:`estimated_prior`).
    Rows with a null id don't take part, repeated labels count once.
    Without a toxic document, or a word that tells them from others, the model
    scores every text near 0.
    """
    place = F.xxhash64("doc_id")
    toxic_ids = labels.filter("doc_id is not null and toxic = 1").select("doc_id").distinct()
    any_ids = documents.filter("doc_id is not null").select("doc_id")
    chosen = (toxic_ids.orderBy(place).limit(max_documents).withColumn("toxic", F.lit(1))
              .union(any_ids.orderBy(place).limit(UNLABELLED_PER_TOXIC * max_documents).distinct().withColumn("toxic", F.lit(0))))
    sample = cut_lineage(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # ids, limited above
                         .select("toxic", "text").mapInArrow(list_features, "toxic int, words array<string>"))
    read = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_any = read.get(1, 0), read.get(0, 0)
    if not n_toxic:
        return ToxicityModel({}, -5.0)
    shares = word_shares(sample, n_toxic, n_any)
    prior = estimated_prior(shares, n_toxic, n_any) if prior is None else prior
    clean = (F.col("u") - prior * F.col("p")) / max(1e-6, 1 - prior)
    model = fit_words(sample, telling_words(shares, clean), prior)
    # Toxic documents among the unlabelled ones hide words; without those found so far, more words tell.
    others = sample.filter((F.col("toxic") == 1) | (model.log_odds(F.col("words")) < 0))
    n_others = others.filter("toxic = 0").count()
    if not model.weights or not n_others:
        return model
    return fit_words(sample, telling_words(word_shares(others, n_toxic, n_others), F.col("u")), prior)


def word_shares(sample: DataFrame, n_toxic: int, n_others: int) -> DataFrame:
    """``word, p, u, z``: its shares of toxic and other documents, and how clearly they differ."""
    both = (F.col("n_p") + F.col("n_u")) / (n_toxic + n_others)
    return cut_lineage(
        sample.select("toxic", F.explode("words").alias("word")).groupBy("word")
        .agg(F.sum("toxic").alias("n_p"), F.sum(1 - F.col("toxic")).alias("n_u"))
        .filter(F.col("n_p") >= max(MIN_TOXIC_DOCUMENTS, MIN_TOXIC_SHARE * n_toxic))
        .select("word", (F.col("n_p") / n_toxic).alias("p"), (F.col("n_u") / n_others).alias("u"), both.alias("both"))
        .withColumn("z", (F.col("p") - F.col("u")) / F.sqrt(
            F.col("both") * (1 - F.col("both")) * (1 / n_toxic + 1 / n_others) + 1e-12)))


def telling_words(shares: DataFrame, clean: Column) -> list[str]:
    """The words (at most ``MAX_FEATURES``) that mark toxic documents; ``clean`` is a word's share of clean ones."""
    return [r["word"] for r in shares.filter((F.col("z") >= MIN_Z) & (F.col("p") >= MIN_LIFT * clean))
            .orderBy(F.desc("z"), "word").limit(MAX_FEATURES).collect()]


def fit_words(sample: DataFrame, features: list[str], prior: float) -> ToxicityModel:
    """The model on these words."""
    if not features:
        return ToxicityModel({}, -5.0)
    known = F.array(*[F.lit(f) for f in features])
    rows = sample.select("toxic", F.array_intersect("words", known).alias("found")).collect()
    column = {word: i for i, word in enumerate(features)}
    table, toxic = np.zeros((len(rows), len(features)), np.float32), np.array([r["toxic"] == 1 for r in rows])
    for i, r in enumerate(rows):
        table[i, [column[w] for w in r["found"]]] = 1
    weights, bias = fit_positive_unlabelled(table[toxic], table[~toxic], prior)
    bias -= cut_off(table[~toxic] @ weights + bias, prior)
    return ToxicityModel(dict(zip(features, weights.tolist())), float(bias))


def estimated_prior(counts: DataFrame, n_toxic: int, n_any: int) -> float:
    """The toxic share of all documents, from words' shares ``p`` of toxic and ``u`` of all documents.

    A word's share of all documents is at least the toxic share times ``p``, and
    no more for words that only toxic documents use.  So the least ``u / p`` is
    the estimate, with each share moved by its standard error, as rare words
    would give too low a ratio by chance.
    """
    error = lambda name, n: F.sqrt(F.col(name) * (1 - F.col(name)) / n)
    high, low = F.col("u") + error("u", n_any), F.col("p") - error("p", n_toxic)
    least = counts.filter((low > 0) & (high > 0)).agg(F.min(high / low)).first()[0]
    return min(least or 0.0, 1.0)


def cut_off(scores: np.ndarray, prior: float) -> float:
    """Half way from a usual document to the lowest toxic one, if a share ``prior`` is toxic.

    Of the ``prior`` highest scores, those no higher than the median tell nothing.
    """
    middle = np.median(scores)
    top = np.sort(scores)[len(scores) - max(1, round(prior * len(scores))):]
    top = top[top > middle + 0.1]
    return (middle + top.min()) / 2 if len(top) else 0.0


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document, by its whole text.

    Null and empty texts get the model's bias as their score; repeated rows are
    scored alike; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [float(model.score(t.as_py())) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
