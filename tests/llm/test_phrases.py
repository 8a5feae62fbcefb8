"""Phrases of a small corpus against a model that counts every phrase of every text."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from shoplens.llm import phrases

#: Made-up texts: null, empty, repeated, very long, with rare white space and separators.
ODD = [(None, None), ("", "en"), (" \t ", "en"), ("A b\tc\x0bD. e", None), ("go " * 20_000, "en"), ("é É a\x1cb, " * 40, "fr"), ("x y z w v " * 31, "fr")]


def plain(rows, least, most, covered):
    counts, found = defaultdict(Counter), set()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(n))))
    for lang, own in counts.items():
        total, kept = sum(n for p, n in own.items() if len(p) == 1), []
        some = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        largest = Counter()
        for p, a in some.items():
            for i, j in combinations(range(len(p) + 1), 2):
                if j - i < len(p):
                    largest[p[i:j]] = max(largest[p[i:j]], a)
        for p, a in some.items():
            score, k = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
            if 100 * largest[p] < covered * a:
                kept.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        found |= {(lang, i + 1, p.decode(), -a, left, right, total, -s) for i, (s, a, p, left, right) in enumerate(sorted(kept)[:most])}
    return found


@pytest.mark.parametrize("step", [16, 2])
def test_phrases_equal_plain_counts(spark, step):
    draw = random.Random(step)
    words = ["the", "The", "red", "fox", "ran", "of", "new", "york", "city", "ünder", "it's", "-"]
    rows = [(" ".join(w + draw.choice(["", "", "", "", ",", "."]) for w in draw.choices(words, [9, 3, 4, 4, 2, 9, 6, 6, 5, 1, 1, 1], k=draw.randrange(60))), draw.choice(["en", "fr"])) for _ in range(300)]
    rows += [(" once more with feeling ", "en")] * 40 + ODD
    df = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int").repartition(3)
    for least, most in ((30, 2000), (5, 20)):
        assert {tuple(r) for r in phrases.collocations(df, least, most, step=step).collect()} == plain(rows, least, most, 80)
    assert phrases.collocations(df.limit(0)).count() == 0


def test_chunks_of_several_pieces_add_up():
    chunks = pa.record_batch([["en", "en", "fr"], ["a b a b \n \n \n", "b a c d e", "a b \n \n \n"], [2, 5, 1]], ["lang", "chunk", "n"])
    expected = {("en", 2, "a b"): 4, ("en", 2, "b a"): 7, ("en", 2, "a c"): 5, ("fr", 2, "a b"): 1}
    for piece in (1, 1000):
        total = Counter()
        for batch in phrases.count_in_chunks(iter([chunks.slice(i, 1) for i in range(3)]), (2,), None, piece):
            total.update({(r["lang"], r["words"], r["phrase"]): r["n"] for r in batch.to_pylist()})
        assert total == expected
