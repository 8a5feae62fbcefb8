"""Language of every word of a text, and of the text, by a linear-chain conditional random field.

Features of a word are its character n-grams (those at its ends are its affixes) and, for frequent words,
the word itself as an entry of a lexicon.  Transitions between the languages of neighbouring words are
learnt from code-switched text, made by stringing together passages of labelled documents.  Marginals
come from the forward-backward algorithm over whole texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.texts import Lookup, Vocabulary, WordValues, grams, labelled_sample, ragged, read, use_python, whole

#: Rows of the table that holds the weights of hashed features.
FEATURES = 1 << 18

#: Positions that are scanned at once; longer texts are cut there and stitched exactly.
SEGMENT = 128


def _lettered(word: str) -> bool:
    return word.isalpha() or any(map(str.isalpha, word))


class LanguageModel:
    """Fitted to ``(language, text)`` rows."""

    def __init__(self, rows: list[tuple], sequences: int = 4000, length: int = 32, rounds: int = 6, seed: int = 1):
        self.languages = sorted({r[0] for r in rows})
        kinds = len(self.languages)
        self.weights = np.zeros((FEATURES, kinds))
        self.moves = np.zeros((kinds, kinds))
        words = Vocabulary()
        lists = [[w for w in text.lower().split() if _lettered(w)] for _, text in rows]
        number = {name: i for i, name in enumerate(self.languages)}
        label = np.array([number[name] for (name, _), own in zip(rows, lists) if own], np.int64)
        flat, sizes = words.numbers([own for own in lists if own])
        common = [w for w, n in zip(words.new, words.seen) if n >= 5]
        self.lexicon = Lookup(self._whole(common))
        if kinds < 2 or not len(flat):
            return
        word, feature = self.features(words.new)
        spans = np.searchsorted(word, np.arange(len(words.new) + 1))
        draw = np.random.default_rng(seed)
        starts = np.cumsum(sizes) - sizes
        by_kind = [np.flatnonzero(label == k) for k in range(kinds)]
        squares, move_squares = np.full_like(self.weights, 1e-4), np.full_like(self.moves, 1e-4)
        for _ in range(rounds * sequences // 200):
            x, y = np.empty((200, length), np.int64), np.empty((200, length), np.int64)
            for i in range(200):
                at = 0
                while at < length:
                    document = draw.choice(by_kind[draw.integers(kinds)])
                    n = min(int(draw.integers(3, length + 1)), length - at, sizes[document])
                    first = starts[document] + draw.integers(sizes[document] - n + 1)
                    x[i, at:at + n], y[i, at:at + n] = flat[first:first + n], label[document]
                    at += n
            own, place = np.unique(x, return_inverse=True)
            counts = spans[own + 1] - spans[own]
            used = feature[ragged(spans[own], counts)]
            of = np.repeat(np.arange(len(own)), counts)
            emission = _totals(of, self.weights[used], len(own))[place.ravel()]
            marginal, pairs = marginals(emission, np.full(200, length), self.moves, True)
            wrong = marginal
            wrong[np.arange(len(wrong)), y.ravel()] -= 1
            slope = np.zeros_like(self.weights)
            per_word = _totals(place.ravel(), wrong, len(own)) / 200
            for k in range(kinds):
                slope[:, k] = np.bincount(used, per_word[of, k], FEATURES)
            squares += slope ** 2
            self.weights -= 0.1 * slope / np.sqrt(squares)
            seen = np.zeros_like(self.moves)
            np.add.at(seen, (y[:, :-1].ravel(), y[:, 1:].ravel()), 1)
            slope = (pairs - seen) / 200
            move_squares += slope ** 2
            self.moves -= 0.1 * slope / np.sqrt(move_squares)

    @staticmethod
    def _whole(words: list[str]) -> np.ndarray:
        """A hash of each whole word."""
        word, at, (runs,) = grams(words, range(1, 2))
        place = (at.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (runs ^ place) * np.uint64(0x94D049BB133111EB)
        mixed ^= mixed >> np.uint64(31)
        starts = np.flatnonzero(at == 0)
        return np.add.reduceat(mixed, starts) if len(starts) else mixed

    def features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the weight table for each word, sorted by word."""
        word, at, orders = grams(words, range(1, 5))
        size = np.bincount(word, minlength=len(words))
        rows, found = [], []
        for back, runs in enumerate(orders):
            some = np.flatnonzero((at >= max(back, 1)) & ((back > 0) | (at < size[word] - 1)))
            rows.append(word[some])
            found.append((runs[some] + np.uint64(back)) * np.uint64(0x94D049BB133111EB) >> np.uint64(46))
        hashes = self._whole(words)
        known = np.flatnonzero(self.lexicon.rows(hashes) >= 0)
        rows.append(known)
        found.append(hashes[known] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46))
        rows, found = np.concatenate(rows), np.concatenate(found).astype(np.int64)
        order = np.argsort(rows, kind="stable")
        return rows[order], found[order]

    def emissions(self, words: list[str]) -> np.ndarray:
        """Of each word, a score for each language and whether it has a letter."""
        word, feature = self.features(words)
        lettered = np.fromiter(map(_lettered, words), bool, len(words))
        return np.column_stack([_totals(word, self.weights[feature], len(words)) * lettered[:, None], lettered]).astype(np.float32)

    def shares(self, values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Of each text, the expected share of its lettered words in each language; all 0 if none."""
        likely = marginals(values[:, :-1].astype(np.float64), sizes, self.moves) * values[:, -1:]
        text = np.repeat(np.arange(len(sizes)), sizes)
        total = np.bincount(text, values[:, -1], len(sizes))
        return _totals(text, likely, len(sizes)) / np.maximum(total, 1)[:, None]


def _totals(of: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.column_stack([np.bincount(of, column, n) for column in values.T]) if n else np.zeros((0, values.shape[1]))


def _forward(emission: np.ndarray, sizes: np.ndarray, move: np.ndarray) -> np.ndarray:
    """Normalised forward messages of sequences laid end to end.  All segments are scanned at once
    from every possible state, which gives what each does to the message that enters it; the
    messages are then passed along each sequence, and the segments scanned again."""
    kinds = emission.shape[1]
    parts = -(-sizes // SEGMENT)
    part = ragged(np.zeros_like(parts), parts)
    begin = np.repeat(np.cumsum(sizes) - sizes, parts) + part * SEGMENT
    length = np.minimum(np.repeat(sizes, parts) - part * SEGMENT, SEGMENT)
    order = np.argsort(-length, kind="stable")
    begin, length, part = begin[order], length[order], part[order]
    active = np.searchsorted(-length, -np.arange(SEGMENT), "left")

    def scan(state: np.ndarray, keep: np.ndarray | None) -> np.ndarray:
        for step, n in enumerate(active):
            if not n:
                break
            now = state[:n] @ move
            if step == 0:
                now[part[:n] == 0] = state[:n][part[:n] == 0]  # nothing comes before a text
            now *= emission[begin[:n] + step][:, None] if now.ndim == 3 else emission[begin[:n] + step]
            now /= now.sum(axis=-1 if now.ndim == 2 else (1, 2), keepdims=True)
            state[:n] = now
            if keep is not None:
                keep[begin[:n] + step] = now
        return state

    enter = np.full((len(begin), kinds), 1 / kinds)
    if len(parts) and parts.max() > 1:
        effect = scan(np.tile(np.eye(kinds), (len(begin), 1, 1)), None)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        first = np.cumsum(parts) - parts
        for k in range(1, int(parts.max())):
            longer = first[parts > k] + k
            message = np.einsum("ni,nij->nj", enter[place[longer - 1]], effect[place[longer - 1]])
            enter[place[longer]] = message / message.sum(1, keepdims=True)
    kept = np.empty_like(emission)
    scan(enter, kept)
    return kept


def marginals(scores: np.ndarray, sizes: np.ndarray, moves: np.ndarray, pairs: bool = False):
    """Probability of each state at each position of sequences laid end to end; with ``pairs`` also the
    expected number of moves between states, for sequences of equal length."""
    emission = np.exp(np.clip(scores - scores.max(1, keepdims=True), -30, 0)) if len(scores) else scores
    move = np.exp(moves - moves.max())
    back = ragged(np.cumsum(sizes) - sizes, sizes)
    ends = np.repeat(2 * np.cumsum(sizes) - sizes - 1, sizes)
    back = ends - back
    forward = _forward(emission, sizes, move)
    backward = _forward(emission[back], sizes, move.T)[back]
    both = forward * backward / emission
    both /= both.sum(1, keepdims=True)
    if not pairs:
        return both
    ahead, after = (x.reshape(len(sizes), -1, x.shape[1]) for x in (forward, backward))
    joint = ahead[:, :-1, :, None] * move * after[:, 1:, None, :]
    return both, (joint / joint.sum((2, 3), keepdims=True)).sum((0, 1))


def fit(labelled: DataFrame, most: int = 300) -> LanguageModel | None:
    """Fit to at most ``most`` documents (``doc_id``, ``text``, ``lang``) of each language; None without
    any.  Rows that repeat a doc_id may count again."""
    rows = labelled_sample(labelled, labelled.select("doc_id", F.col("lang").alias("label")), most)
    return LanguageModel(rows) if rows else None


_WORDS: dict = {}


def identify(df: DataFrame, model: LanguageModel | None, text: str = "text", into: str = "language") -> DataFrame:
    """Add a struct of ``name``, the language that most words of the whole text are in, and ``share``,
    the share of its words.  Texts that are null or have no letter, and all without a model, are
    ``und`` with share 0."""
    if model is None:
        return df.withColumn(into, F.struct(F.lit("und").alias("name"), F.lit(0.0).alias("share")))
    use_python(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)  # its size is fixed by FEATURES

    @F.arrow_udf("struct<name: string, share: double>")
    def language(texts: pa.Array) -> pa.Array:
        own = shared.value
        if id(own) not in _WORDS:
            _WORDS.clear()
            _WORDS[id(own)] = WordValues(own.emissions)
        shares = own.shares(*_WORDS[id(own)].of([t.lower() for t in texts.to_pylist()]))
        best = shares.argmax(1)
        share = np.minimum(shares[np.arange(len(best)), best], 1)
        names = [own.languages[k] if s > 0 else "und" for k, s in zip(best, share)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(share)], ["name", "share"])

    return df.withColumn(into, language(whole(text)))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is left out of fitting: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from the labelled documents that are not held out."""
    documents = read(spark, root, "documents")
    model = fit(documents.where(~held_out()).select("doc_id", "text", "lang"))
    return identify(documents.select("doc_id", "text"), model) \
        .select("doc_id", held_out().alias("held_out"), F.col("language.name").alias("lang_pred"), F.col("language.share").alias("score"))
