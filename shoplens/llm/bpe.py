"""Byte-pair encoding and decoding with the vocabulary file of a public tokenizer.

A text is split into pieces at single spaces, each distinct piece is encoded once per worker, and
the ids of the pieces are joined.  The merging keeps a short word as two small contiguous arrays,
its parts and the ranks of adjacent parts: it looks for the lowest rank, deletes the boundary there
and refreshes the two ranks beside it, until no adjacent parts can merge.  Numpy does a step for
many words at once.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.texts import Lookup, Vocabulary, ragged, read, use_python, whole

#: How byte-level vocabularies cut a text into words, a leading space included.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_NEVER = np.int64(1) << 60
_ID = np.int64((1 << 24) - 1)


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a vocabulary file: printable Latin-1 characters
    stand for themselves, the other bytes for the characters from 256 on, in order."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Merger:
    """Merges the bytes of many words at once.  Each word is a row of parts and a row of the ranks of
    adjacent parts; a step finds each row's lowest rank, deletes that boundary and refreshes the
    ranks on both sides.  Rows leave when nothing in them merges."""

    def __init__(self, model: dict):
        vocab, end = model["vocab"], model.get("end_of_word_suffix") or ""
        shown = byte_characters()
        self.start = np.array([vocab[shown[b]] for b in range(256)], np.int64)
        self.last = np.array([vocab[shown[b] + end] for b in range(256)], np.int64)
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self.pairs = Lookup(np.array([vocab[a] << 24 | vocab[b] for a, b in pairs], np.uint64))
        #: the rank above, the merged id below: the lowest number is the merge that comes first
        self.merges = np.array([rank << 24 | vocab[a + b] for rank, (a, b) in enumerate(pairs)] + [_NEVER], np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (np.maximum(left, 0) << 24 | np.maximum(right, 0)).astype(np.uint64)
        return np.where((left < 0) | (right < 0), _NEVER, self.merges[self.pairs.rows(keys.ravel()).reshape(keys.shape)])

    def ids(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and how many each word has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        counts, found = np.zeros(len(words), np.int64), np.empty(int(sizes.sum()), np.int64)
        text, starts = np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes
        least = 0
        while least < sizes.max(initial=0):
            most = max(8, 2 * least)
            rows = np.flatnonzero((sizes > least) & (sizes <= most))
            for some in np.array_split(rows, len(rows) * most // 1_000_000 + 1) if len(rows) else []:
                self._merge(some, most, text, starts, sizes, counts, found)
            least = most
        return found[ragged(starts, counts)], counts

    def _merge(self, rows, width, text, starts, sizes, counts, found) -> None:
        columns = np.arange(width)
        inside = columns < sizes[rows, None]
        parts = np.full((len(rows), width), -1, np.int64)
        parts[inside] = self.start[text[ragged(starts[rows], sizes[rows])]]
        ends = sizes[rows] - 1
        parts[np.arange(len(rows)), ends] = self.last[text[starts[rows] + ends]]
        ranks = np.full((len(rows), width), _NEVER)
        ranks[:, :-1] = self._ranks(parts[:, :-1], parts[:, 1:])
        while len(rows):
            at = ranks.argmin(1)
            lowest = ranks[np.arange(len(rows)), at]
            done = lowest == _NEVER
            if done.any():
                whole_rows = parts[done]
                counts[rows[done]] = own = (whole_rows >= 0).sum(1)
                found[ragged(starts[rows[done]], own)] = whole_rows[whole_rows >= 0]
                rows, parts, ranks, at, lowest = (x[~done] for x in (rows, parts, ranks, at, lowest))
            row = np.arange(len(rows))
            after = columns[:-1] > at[:, None]
            parts[row, at] = lowest & _ID
            np.copyto(parts[:, :-1], parts[:, 1:].copy(), where=after)
            np.copyto(ranks[:, :-1], ranks[:, 1:].copy(), where=after)
            parts[:, -1], ranks[:, -1] = -1, _NEVER
            right = np.minimum(at + 1, width - 1)
            ranks[row, at] = self._ranks(parts[row, at], np.where(at + 1 < width, parts[row, right], -1))
            left = np.flatnonzero(at)
            ranks[left, at[left] - 1] = self._ranks(parts[left, at[left] - 1], parts[left, at[left]])


class BytePairs:
    """Encoder and decoder for the content of one vocabulary file.  Ids are the same as those of the
    file's own library without added special tokens; special tokens written in a text become
    their ids.  Words of more than ``longest`` bytes, for which repeated scans would be slow, are
    merged by the library."""

    def __init__(self, content: str, longest: int = 128, limit: int = 400_000):
        from tokenizers import Tokenizer

        self.library, self.longest, self.limit = Tokenizer.from_str(content), longest, limit
        spec = json.loads(content)
        self.merger = Merger(spec["model"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.shown = byte_characters()
        self.byte_of = {c: b for b, c in self.shown.items()}
        end = spec["model"].get("end_of_word_suffix") or ""
        bytes_of = {i: bytes(self.byte_of[c] for c in token.removesuffix(end))
                         for token, i in spec["model"]["vocab"].items() if token not in self.special}
        bytes_of |= {i: token.encode() for token, i in self.special.items()}
        tokens = [bytes_of.get(i, b"") for i in range(max(bytes_of) + 1)]
        self.token_sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        before = spec["pre_tokenizer"]
        #: whether a word's leading space belongs to it; else white space is dropped
        self.spaced = before["type"] == "ByteLevel"
        pattern = BYTE_LEVEL_WORDS if self.spaced else before["pretokenizers"][0]["pattern"]["Regex"]
        self.words, self.words_and_spaces = regex.compile(pattern).findall, regex.compile(f"{pattern}| ").findall
        self.pieces = Vocabulary()
        self.starts = self.sizes = np.empty(0, np.int64)
        self.uneven = np.empty(0, bool)
        self.pool = np.empty(0, np.int32)

    def _split(self, text: str) -> list[str]:
        """The words of a text, within which bytes are merged."""
        if _latin(text):
            return self.words(text if self.spaced else text.lower())
        # normal forms and letters beyond Latin are left to the library's own tables
        plain = self.library.normalizer.normalize_str(text) if self.library.normalizer else text
        return [bytes(map(self.byte_of.__getitem__, w)).decode("utf-8", "surrogateescape")
                for w, _ in self.library.pre_tokenizer.pre_tokenize_str(plain)]

    def _split_pieces(self, pieces: list[str]) -> tuple[list[str], np.ndarray]:
        """The words of many pieces in one list and how many each piece has, by one scan over the
        pieces joined with spaces."""
        if not pieces:
            return [], np.empty(0, np.int64)
        if self.spaced:
            words = self.words(" " + " ".join(pieces))
            cuts = np.fromiter((w[0] == " " for w in words), bool, len(words))
            return words, np.diff(np.append(np.flatnonzero(cuts), len(words)))
        words = self.words_and_spaces(" ".join(pieces).lower())
        cuts = np.flatnonzero(np.fromiter((w == " " for w in words), bool, len(words)))
        counts = np.diff(np.concatenate([[-1], cuts, [len(words)]])) - 1
        return [w for w in words if w != " "], counts

    def _merged(self, flat: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array and how many each has, each distinct word merged once."""
        words = Vocabulary()
        numbers, _ = words.numbers([flat])
        new = [w.encode("utf-8", "surrogateescape") for w in words.new]
        long = [i for i, w in enumerate(new) if len(w) > self.longest]
        ids, sizes = self.merger.ids([w if len(w) <= self.longest else b"" for w in new])
        starts = np.cumsum(sizes) - sizes
        if long:
            more = [[t.id for t in self.library.model.tokenize("".join(map(self.shown.__getitem__, new[i])))] for i in long]
            sizes[long] = own = np.fromiter(map(len, more), np.int64, len(more))
            starts[long] = len(ids) + np.cumsum(own) - own
            ids = np.concatenate([ids, *map(np.array, more)])
        return ids[ragged(starts[numbers], sizes[numbers])], sizes[numbers]

    def _merged_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lists = [self._split(t) for t in texts]
        ids, sizes = self._merged([w for own in lists for w in own])
        return ids, _sums(sizes, np.fromiter(map(len, lists), np.int64, len(lists)))

    def _learn(self) -> None:
        """Encode the pieces met for the first time."""
        new = self.pieces.new
        uneven = np.fromiter((self.spaced and _uneven(p) for p in new), bool, len(new))
        alone = np.fromiter((isinstance(p, tuple) or not _latin(p) for p in new), bool, len(new))
        sizes, starts = np.zeros((2, len(new)), np.int64)
        pool = [self.pool]
        for some, split in ((~alone & ~uneven, self._split_pieces), (alone & ~uneven, None)):
            some = np.flatnonzero(some)
            if split:
                words, counts = split([new[i] for i in some])
                ids, own = self._merged(words)
                own = _sums(own, counts)
            else:
                ids, own = self._merged_texts([p[0] if isinstance(p := new[i], tuple) else " " + p if self.spaced else p for i in some])
            sizes[some], starts[some] = own, sum(map(len, pool)) + np.cumsum(own) - own
            pool.append(ids.astype(np.int32))
        self.pool = np.concatenate(pool)
        self.starts, self.sizes = np.concatenate([self.starts, starts]), np.concatenate([self.sizes, sizes])
        self.uneven = np.concatenate([self.uneven, uneven])
        new.clear()

    def encode(self, texts: list[str], special: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has.  Unless ``special``, the names of
        special tokens are ordinary text.

        Words meet at single spaces; only where white space adjoins white space does the next
        character decide how it is cut, and such a text is split as a whole."""
        marked = [i for i, t in enumerate(texts) if special and any(token in t for token in self.special)]
        if marked:
            return self._encode_marked(texts, marked)
        kept = self.pieces.forget_rare(self.limit)
        if kept is not None:
            self.pool = self.pool[ragged(self.starts[kept], self.sizes[kept])]
            self.sizes, self.uneven = self.sizes[kept], self.uneven[kept]
            self.starts = np.cumsum(self.sizes) - self.sizes
        lists = [t.split(" ") for t in texts]
        if self.spaced:
            for own in lists:
                own[0] = (own[0],)
        flat, counts = self.pieces.numbers(lists)
        if self.pieces.new:
            self._learn()
        sizes = self.sizes[flat]
        ids, lengths = self.pool[ragged(self.starts[flat], sizes)], _sums(sizes, counts)
        uneven = np.flatnonzero(_sums(self.uneven[flat], counts))
        if len(uneven):
            more, own = self._merged_texts([texts[i] for i in uneven])
            starts = np.cumsum(lengths) - lengths
            starts[uneven], lengths[uneven] = len(ids) + np.cumsum(own) - own, own
            ids = np.concatenate([ids, more.astype(np.int32)])[ragged(starts, lengths)]
        return ids, lengths

    def _encode_marked(self, texts: list[str], marked: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``; texts in which special tokens are written are cut there first."""
        parts = [[t] for t in texts]
        for i in marked:
            parts[i] = self.specials.split(texts[i])
        flat = [p for own in parts for p in own]
        ids, lengths = self.encode(["" if p in self.special else p for p in flat])
        starts = np.cumsum(lengths) - lengths
        tokens = [i for i, p in enumerate(flat) if p in self.special]
        starts[tokens], lengths[tokens] = len(ids) + np.arange(len(tokens)), 1
        ids = np.concatenate([ids, np.array([self.special[flat[i]] for i in tokens], ids.dtype)])
        return ids[ragged(starts, lengths)], _sums(lengths, np.fromiter(map(len, parts), np.int64, len(parts)))

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
        """The texts of consecutive runs of ``lengths[i]`` ids."""
        sizes = self.token_sizes[ids]
        text = self.token_bytes[ragged(self.token_starts[ids], sizes)].tobytes()
        ends = np.cumsum(_sums(sizes, lengths)).tolist()
        return [text[a:b].decode("utf-8", "replace") for a, b in zip([0, *ends], ends)]


def _latin(text: str) -> bool:
    """Whether normal forms, lower case and word patterns are those of plain Latin text."""
    return text.isascii() or max(text) < "\u0130"


def _uneven(piece) -> bool:
    """Whether the white space beside a piece would be cut otherwise in its text."""
    if isinstance(piece, tuple):
        return piece[0][-1:].isspace()
    return not piece or piece[0].isspace() or piece[-1].isspace()


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``counts[i]`` values each."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


_LOADED: dict = {}


def loaded(content) -> BytePairs:
    """The worker's encoder for a broadcast vocabulary file."""
    if content.value not in _LOADED:
        _LOADED.clear()
        _LOADED[content.value] = BytePairs(content.value)
    return _LOADED[content.value]


def vocabulary_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_vocabulary(spark: SparkSession, path: str):
    """Broadcast a vocabulary file, whose size is fixed (a few MB)."""
    use_python(spark)
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(df: DataFrame, path: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the token ids of each whole text as an array of ints.  A null or empty text has none.
    An existing column ``into`` is replaced; all others stay."""
    content = load_vocabulary(df.sparkSession, path)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        found, lengths = loaded(content).encode(texts.to_pylist())
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), pa.array(found, pa.int32()))

    return df.withColumn(into, ids(whole(text)))


def decode(df: DataFrame, path: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text that the token ids stand for, special tokens included; null ids give an empty
    text."""
    content = load_vocabulary(df.sparkSession, path)

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        ids, lengths = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        return pa.array(loaded(content).decode(ids, lengths), pa.string())

    return df.withColumn(into, texts(F.coalesce(F.col(ids), F.array().cast("array<int>"))))


def encoding_digests(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Encode every document and decode it again; per document the number of tokens and SHA-256
    digests of the ids and of the decoded text, by which another encoder can be compared."""
    path = path or vocabulary_file("byte_bpe_50k.json")
    documents = read(spark, root, "documents").select("doc_id", "text")
    return decode(encode(documents, path), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
