"""Runs of words and the quality ledger on small texts, against plain models."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import quality, runs

#: Made-up texts: null, empty, blank, repeated, very long, other scripts, rare white space.
ODD = [None, "", " \n\t ", "one", "one", "a b a b a b a b", "x " * 5, "x " * 6, "É É " * 9, "word " * 30_000, "中文 😀 é\x1cb\x0bc",
       "\n".join(["same line here"] * 9 + ["", " "]), " ".join(f"w{i % 90}" for i in range(450)), "LOUD WORDS!! " * 40, "a | b\n" * 60]


def plain_runs(words, exponent=4, shortest=6):
    found = {}
    for q in range(1, len(words) // exponent + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(shortest, exponent * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_equal_every_period_tried():
    draw = random.Random(12)
    for _ in range(300):
        texts = []
        for _ in range(draw.randrange(4)):
            part = [draw.randrange(draw.choice((1, 2, 3, 9))) for _ in range(draw.randrange(12))]
            texts.append(part[:draw.randrange(9)] + part * draw.randrange(7) + part[:draw.randrange(9)] + part[3:] * 5)
        sizes = np.array([len(t) for t in texts], np.int64)
        start, length, period = runs.find(np.array(sum(texts, []), np.int64), sizes, 4, 6)
        assert list(zip(start.tolist(), length.tolist(), period.tolist())) == \
            [(s + before, n, q) for t, before in zip(texts, np.cumsum(sizes) - sizes) for s, n, q in plain_runs(t)]


def test_texts_lose_the_repeats_of_each_run(spark):
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD)], "doc_id bigint, text string, runs string")
    for row in runs.with_runs(df, piece=500).orderBy("doc_id").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", ODD[row.doc_id] or "")
        expected = [(0, 30_000, 1)] if len(words) == 30_000 else plain_runs(words)
        assert [tuple(r) for r in row.repeats.runs] == expected and row.repeats.n_words == len(words) and row.runs == "kept"
        gone = {i for s, n, q in expected for i in range(s + q, s + n)}
        assert row.repeats.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert runs.with_runs(df.limit(0)).count() == 0


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = {}
    for w in windows:
        times[w] = times.get(w, 0) + 1
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)})}


def test_measurements_and_failed_rules(spark):
    draw = random.Random(2)
    prose = [" ".join(draw.choices(["tree", "river", "stone", "cloud", "house", "bread", "winter", "light"], k=n)) for n in (49, 60, 300)]
    texts = ODD + prose
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, measured int")
    rows = quality.ledger(df).orderBy("doc_id").collect()
    for row, text in zip(rows, texts):
        got, expected = row.measured.asDict(), plain_counts(text)
        assert {k: got[k] for k in expected} == expected, text and text[:50]
        assert bool(row.failed & 1) == (expected["n_words"] < 50)
        assert bool(row.failed & 2) == (100 * expected["n_repeat_words"] > 50 * expected["n_words"])
    assert quality.ledger(df.limit(0)).count() == 0


def test_policies_and_ablation_read_the_ledger_alone(spark):
    failed = [0, 0, 1, 1, 3, 2, 4, 5, 64]
    entries = spark.createDataFrame([(i, f) for i, f in enumerate(failed)], "doc_id bigint, failed bigint")
    assert entries.where(quality.passes(quality.BASE)).count() == 4 and entries.where(quality.passes(quality.PROSE)).count() == 2
    rows = {r.rule: (r.failing, r.alone, r.kept) for r in quality.ablation(entries, quality.BASE).collect()}
    assert rows == {"few_words": (4, 3, 4), "repeated_words": (2, 1, 4)}
    with pytest.raises(ValueError):
        quality.Policy(3, ("unknown",)).bits
    assert quality.ablation(entries.where(F.lit(False)), quality.BASE).count() == 0
