"""Toxicity of documents by two Kneser-Ney models of the characters of words, one of toxic and one of
ordinary text.

Each model discounts its own counts of the longest character runs and falls back on continuation counts
that both share, so an expression too rare to say anything gets nearly the same probability from both.
The score compares the models' log-likelihoods, normalised by length, over whole documents and over their
most toxic passages: a few words decide in a text of thousands.  A logistic curve turns the comparison
into a probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.texts import Lookup, Vocabulary, WordValues, grams, labelled_sample, read, use_python, whole

#: Characters in the longest runs, and what is taken off every continuation count.
ORDER, DISCOUNT = 5, 0.75

#: What is taken off a class's own counts: so few occurrences say nothing about the class.
RARE = 3

#: Words in the passages whose likelihoods are compared.
PASSAGES = (1, 4, 16)


def _mix(key: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Keys of pairs of hashes."""
    return (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + code


def _shared(orders: list[np.ndarray], contexts: list[np.ndarray]) -> np.ndarray:
    """Probability of each character after its context by continuation counts of both classes: how many
    different characters stand before a run, not how often it occurs."""
    likely = None
    for k in range(len(orders) - 1):
        runs, of = np.unique(orders[k], return_inverse=True)
        longer, first = np.unique(orders[k + 1], return_index=True)
        before = np.bincount(of[first], minlength=len(runs)).astype(float)
        places, context = np.unique(contexts[k], return_inverse=True)
        _, example = np.unique(orders[k], return_index=True)
        total = np.bincount(context[example], before, len(places))
        kinds = np.bincount(context[example], before > 0, len(places))
        base = 1 / max(1, len(runs)) if likely is None else likely
        likely = (np.maximum(before[of] - DISCOUNT, 0) + DISCOUNT * kinds[context] * base) / np.maximum(total[context], 1e-9)
        likely = np.where(total[context] > 0, likely, base)
    return likely


class ToxicityModel:
    """Fitted to ``(label, text)`` rows with label 1 for toxic and 0 for ordinary text.  ``rate`` is the
    share of toxic documents to expect."""

    def __init__(self, rows: list[tuple], rate: float):
        fitted, tuned = [r for i, r in enumerate(rows) if i % 5], rows[::5]
        words = Vocabulary()
        seen = []
        for label in (1, 0):
            for i in range(0, len(own := [text for of, text in fitted if of == label]), 100):
                words.numbers([text.lower().split() for text in own[i:i + 100]])
            seen.append(words.seen)
        counts = [np.pad(seen[0], (0, len(words) - len(seen[0]))).astype(float)]
        counts.append(seen[1] - counts[0])
        word, at, orders = grams(words.new, range(1, ORDER + 1))
        follows = at > 0
        previous = np.flatnonzero(follows) - 1
        contexts = [np.zeros(len(previous), np.uint64), *(o[previous] for o in orders[:-1])]
        word, orders = word[follows], [o[follows] for o in orders]
        shared = _shared(orders, contexts)
        runs, first, run = np.unique(orders[-1], return_index=True, return_inverse=True)
        places, place = np.unique(contexts[-1], return_inverse=True)
        log, backoff = [], []
        for count in counts:
            own = np.bincount(run, count[word], len(runs))
            total = np.bincount(place, count[word], len(places))
            here = place[first]
            left = np.where(total > 0, np.bincount(here, np.minimum(own, RARE), len(places)) / np.maximum(total, 1), 1)
            log.append(np.log(np.maximum(own - RARE, 0) / np.maximum(total[here], 1) + left[here] * shared[first]))
            backoff.append(np.log(left))
        self.runs, self.contexts = Lookup(runs), Lookup(places)
        self.ratio = np.append(log[0] - log[1], 0).astype(np.float32)
        self.backoff = np.append(backoff[0] - backoff[1], 0).astype(np.float32)
        self.weights = self._tune(tuned, rate)

    def word_ratios(self, words: list[str]) -> np.ndarray:
        """Toxic minus ordinary log-likelihood of each word."""
        if not words:
            return np.zeros(0, np.float32)
        word, at, (context, run) = grams(words, range(ORDER - 1, ORDER + 1))
        follows = np.flatnonzero(at > 0)
        known = self.runs.rows(run[follows])
        value = np.where(known >= 0, self.ratio[known], self.backoff[self.contexts.rows(context[follows - 1])])
        return np.bincount(word[follows], value, len(words)).astype(np.float32)

    def compare(self, ratios: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Of each text, the mean ratio a word in its most toxic passage of each length, and in all of it."""
        total = np.concatenate([[0], np.cumsum(ratios, dtype=np.float64)])
        ends = np.cumsum(sizes)
        starts = ends - sizes
        some = np.flatnonzero(sizes)
        found = np.zeros((len(sizes), len(PASSAGES) + 1))
        text = np.repeat(np.arange(len(sizes)), sizes)
        for column, span in enumerate(PASSAGES):
            to = np.minimum(np.arange(len(ratios)) + span, ends[text])
            passage = (total[to] - total[np.maximum(to - span, starts[text])]) / span
            if len(some):
                found[some, column] = np.maximum.reduceat(passage, starts[some])
        found[:, -1] = (total[ends] - total[starts]) / np.maximum(sizes, 1)
        return np.clip(found, -20, 20)

    def _tune(self, rows: list[tuple], rate: float) -> np.ndarray:
        """Weights of a logistic regression on texts that the models haven't seen."""
        label = np.array([r[0] for r in rows], float)
        values = WordValues(self.word_ratios, 100_000)
        x = np.concatenate([self.compare(*values.of([r[1].lower() for r in rows[i:i + 100]])) for i in range(0, len(rows), 100)])
        x = np.column_stack([x, np.ones(len(x))])
        share = label.mean()
        weight = np.where(label == 1, rate / max(share, 1e-9), (1 - rate) / max(1 - share, 1e-9))
        w = np.zeros(x.shape[1])
        for _ in range(50):
            p = 1 / (1 + np.exp(-x @ w))
            slope = x.T @ (weight * (p - label)) + 0.01 * w
            curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w))
            w -= np.linalg.solve(curve, slope)
        return w

    def scores(self, ratios: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        x = self.compare(ratios, sizes)
        return 1 / (1 + np.exp(-(x @ self.weights[:-1] + self.weights[-1])))


def fit(documents: DataFrame, labels: DataFrame, most: int = 1500) -> ToxicityModel | None:
    """Fit to at most ``most`` labelled documents of each class (``labels``: ``doc_id``, ``toxic``).
    None unless both classes have some.  Rows that repeat a doc_id may count again."""
    own = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("label"))
    rate = own.agg(F.avg("label")).first()[0]
    rows = labelled_sample(documents, own, most)
    return ToxicityModel(rows, rate) if len({r[0] for r in rows[::5]}) == 2 else None


_WORDS: dict = {}


def score(df: DataFrame, model: ToxicityModel | None, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic.  A null or empty text is scored as one
    without words; without a model every score is 0."""
    if model is None:
        return df.withColumn(into, F.lit(0.0))
    use_python(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)  # its size is bounded by the fitted sample

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        own = shared.value
        if id(own) not in _WORDS:
            _WORDS.clear()
            _WORDS[id(own)] = WordValues(own.word_ratios)
        return pa.array(own.scores(*_WORDS[id(own)].of([t.lower() for t in texts.to_pylist()])))

    return df.withColumn(into, toxicity(whole(text)))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is left out of fitting: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled documents that are not held out."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    model = fit(documents, read(spark, root, "labels").where(~held_out()))
    return score(documents, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
