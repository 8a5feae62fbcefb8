"""The training-data operators on small tables with odd rows, against plain models."""

import hashlib
import io
import itertools
import os
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import anchors, bpe, language, packing, search, simhash, token_counts, toxicity, warc
from shoplens.llm.texts import grams, majorities

#: Made-up texts: null, empty, blank, repeated, very long, other scripts, special tokens, white space runs.
ODD = [None, "", " \n\t ", "one", "one", "Hello there,  world\n\n again ", "ÉTÉ déjà ΑΣ. 中文 😀 é", "a<|endoftext|>b",
       "word " * 30_000, "x" * 5_000, "!!! ... ???", "it's 12,345.67 or \t so"]


def table(spark, texts):
    """Documents with an extra column named like one that operators add."""
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_equals_the_library(name):
    from tokenizers import Tokenizer

    path = bpe.vocabulary_file(name)
    library, own = Tokenizer.from_file(path), bpe.BytePairs(open(path, encoding="utf-8").read(), limit=500)
    draw = random.Random(4)
    letters = [chr(i) for i in range(1, 0x250)] + list(" \n\t  '.aes中文é́Σ")
    texts = [t or "" for t in ODD] + ["".join(draw.choices(letters, k=draw.randrange(40))) for _ in range(3000)]
    for some in (texts[:1500], texts[1500:]):
        ids, sizes = own.encode(some)
        for text, found in zip(some, np.split(ids, np.cumsum(sizes)[:-1])):
            assert found.tolist() == library.encode(text, add_special_tokens=False).ids


def test_encode_and_decode_round_trip(spark):
    path = bpe.vocabulary_file("byte_bpe_50k.json")
    rows = bpe.decode(bpe.encode(table(spark, ODD), path), path).orderBy("doc_id").collect()
    assert [r.decoded for r in rows] == [t or "" for t in ODD]
    assert rows[0].ids == [] and rows[0].score == "kept"
    assert bpe.encode(table(spark, []), path).count() == 0


def test_packing_keeps_every_token_once(spark):
    df = table(spark, ODD + ["some words " * n for n in range(1, 60)])
    pieces = packing.cut_documents(df, bpe.vocabulary_file("word_bpe_49k.json"), 64)
    rows = packing.pack(pieces.select("doc_id", "piece", "length"), ["doc_id", "piece"], 64).collect()
    assert sum(r.length for r in rows) == pieces.agg(F.sum(F.length("tokens") / 4)).first()[0]
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64 and len(sequences) <= sum(r.length for r in rows) / 64 + 2
    assert packing.pack_documents(table(spark, [])).count() == 0


def test_packing_plan_is_best_on_small_cases():
    def fewest(sizes, rooms=()):
        if not sizes:
            return len(rooms)
        first, rest = sizes[0], sizes[1:]
        tries = [fewest(rest, tuple(sorted((*rooms[:i], r - first, *rooms[i + 1:])))) for i, r in enumerate(rooms) if r >= first]
        return min([*tries, fewest(rest, tuple(sorted((*rooms, 12 - first))))])

    draw = random.Random(7)
    for _ in range(60):
        sizes = sorted((draw.randint(1, 12) for _ in range(7)), reverse=True)
        plan = packing.plan({s: sizes.count(s) for s in sizes}, 12)
        held = sorted((s for pattern, times in plan for s, n in pattern for _ in range(n * times)), reverse=True)
        assert held == sizes and all(sum(s * n for s, n in pattern) <= 12 for pattern, _ in plan)
        counts = np.bincount(sizes, minlength=13)
        fixed = packing.fix_dominating(counts, 12)
        left = sorted((i for i, n in enumerate(counts.tolist()) for _ in range(n)), reverse=True)
        assert sum(t for _, t in fixed) + fewest(left) == fewest(sizes)


def test_anchors_bring_near_fingerprints_together():
    draw = np.random.default_rng(2)
    a = draw.integers(-2**63, 2**63 - 1, 400)
    flips = [sum(1 << int(i) for i in draw.choice(64, 3, replace=False)) for _ in a]
    b = np.array([(int(x) ^ f) & 2**64 - 1 for x, f in zip(a, flips)], np.uint64).view(np.int64)
    row, anchor, home = simhash.anchors(np.concatenate([a, b]), 3)
    homes = {(r, p) for r, p, h in zip(row, anchor, home) if h}
    reached = set(zip(row, anchor))
    assert all(any((i + 400, p) in reached for r, p in ((i, p) for k, p in homes if k == i)) for i in range(0, 400, 20))


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(5)
    base = [" ".join(draw.choices("abcdefghijklmnop", k=200)) for _ in range(8)]
    texts = ODD + base + [t.replace(" a ", " q ", 1) for t in base] + [t + " end" for t in base]
    rows = simhash.near_duplicates(table(spark, texts)).orderBy("doc_id").collect()
    prints = [int(r.fingerprint, 16) for r in rows]
    label = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.combinations(range(len(texts)), 2):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                label[i] = label[j] = min(label[i], label[j])
    assert [r.component_id for r in rows] == label
    assert prints[:3] == [0, 0, 0]
    assert simhash.near_duplicates(table(spark, [])).count() == 0


def test_majorities_of_long_runs():
    hashes = np.random.default_rng(1).integers(0, 2**64 - 1, 2000, np.uint64)
    got = majorities(hashes, np.array([0, 1, 1499, 0, 500]))
    for value, own in zip(got, (hashes[:0], hashes[:1], hashes[1:1500], hashes[:0], hashes[1500:])):
        bits = [2 * sum(int(h) >> b & 1 for h in own) > len(own) for b in range(64)]
        assert int(value) & 2**64 - 1 == sum(b << i for i, b in enumerate(bits))


def test_search_equals_brute_force(spark):
    draw = random.Random(6)
    vectors = [(i, [draw.uniform(-1, 1) for _ in range(6)]) for i in range(600)]
    vectors += [(600, None), (601, []), (602, [None, 1.0]), (603, [float("nan")]), (604, vectors[3][1]), (605, [1.0])]
    df = spark.createDataFrame(vectors, "id bigint, v array<double>").select("id", search.scaled("v").alias("vector"))
    known = {r.id: r.vector for r in df.where("vector is not null").collect()}
    assert set(range(600, 606)) - set(known) == {600, 602, 603}
    expected = set()
    for q in (i for i in known if i % 50 == 0):
        best = sorted((-sum(x * y for x, y in zip(known[q], v)), i) for i, v in known.items() if i != q)[:5]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert {tuple(r) for r in search.top_k(df, df.where("id % 50 = 0")).collect()} == expected


def test_search_skips_blocks_that_cannot_win():
    vectors = np.repeat(np.eye(8, dtype=np.int64) * 100, 256, axis=0)
    *_, visited = search.best_of_group(np.arange(2048), vectors, np.array([-1]), np.eye(8, dtype=np.int64)[:1], 5)
    assert visited < 8


def test_fingerprints_of_equal_and_edited_texts(spark):
    passage = " ".join(f"word{i}" for i in range(300))
    rows = anchors.edited_likeness(table(spark, [*ODD, passage, passage])).orderBy("doc_id").collect()
    texts = [t or "" for t in [*ODD, passage, passage]]
    for i, r in enumerate(rows):
        after, half = texts[(i + 1) % len(texts)], len(texts[i]) // 2
        edited = texts[i][:len(texts[i]) - half] + after[:half]
        assert r.n_chars == len(texts[i]) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert rows[-2].near_next == 1 and rows[-2].fingerprint == rows[-1].fingerprint
    assert anchors.edited_likeness(table(spark, [])).count() == 0


def test_long_texts_with_a_short_passage_in_common(spark):
    one, other, passage = ([f"{kind}{i}" for i in range(n)] for kind, n in (("a", 30_000), ("b", 30_000), ("p", 60)))
    rows = anchors.edited_likeness(table(spark, [" ".join(passage + one), " ".join(other + passage)])).orderBy("doc_id").collect()
    assert all(0 < r.near_next < 0.01 for r in rows)


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(8)
    plain = ["".join(draw.choices(["ba", "do", "ki", "lu", "me", "so"], k=3)) for _ in range(300)]
    # invented insults stand for real ones
    texts = [" ".join(draw.choices(plain, k=80) + ["zrgoth"] * (i % 4 == 0) + ["vexxil"] * (i % 4 == 0)) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(500)] + [(1000, None)], "doc_id bigint, toxic int")
    model = toxicity.fit(table(spark, texts), labels)
    scores = [r.toxic for r in toxicity.score(table(spark, texts[500:] + ODD), model, into="toxic").orderBy("doc_id").collect()]
    assert all((s >= 0.3) == (i % 4 == 0) for i, s in enumerate(scores[:100]))
    assert all(0 <= s <= 1 for s in scores)
    assert toxicity.fit(table(spark, texts), labels.where("toxic = 0")) is None


def test_language_marginals_equal_enumeration():
    draw = np.random.default_rng(0)
    scores, moves = draw.normal(size=(5, 3)), draw.normal(size=(3, 3))
    total = np.zeros((5, 3))
    for path in itertools.product(range(3), repeat=5):
        weight = np.exp(sum(scores[i, k] for i, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        total[range(5), path] += weight
    for segment in (2, 128):
        language.SEGMENT, before = segment, language.SEGMENT
        got = language.marginals(np.concatenate([scores, scores[:2]]), np.array([5, 0, 2]), moves)[:5]
        language.SEGMENT = before
        assert np.allclose(got, total / total[0].sum())


def test_language_of_held_out_and_odd_texts(spark):
    draw = random.Random(9)
    kinds = {"aa": ["the", "thing", "with", "shore"], "bb": ["él", "niño", "quizás", "señor"]}
    rows = [(i, " ".join(draw.choices(kinds[k], k=30)), k) for i in range(100) for k in [("aa", "bb")[i % 2]]]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit(df.where("doc_id < 60"))
    assert df.where("doc_id >= 60").transform(lambda d: language.identify(d, model)).where("lang != language.name").count() == 0
    found = {r.doc_id: r.language for r in language.identify(table(spark, ODD), model).collect()}
    assert [found[i].name for i in (0, 1, 2, 10)] == ["und"] * 4 and all(0 <= v.share <= 1 for v in found.values())


def test_archives_round_trip(spark, tmp_path):
    rows = [(5, "http://a/ b\n", "same"), (2, None, "same"), (9, "u", None), (7, "v", ""), (-3, "w", "é" * 100_000), (8, "x", "short")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    archives = warc.write_archives(pages, str(tmp_path / "warc"))
    found = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert {i: found[i].refers_to for i in found} == {5: 2, 2: None, 9: 7, 7: None, -3: None, 8: None}
    for i, _, html in rows:
        assert found[i].payload_bytes == len((html or "").encode())
        assert found[i].record_type == ("revisit" if found[i].refers_to else "response")
        assert found[i].payload.decode() == ("" if found[i].refers_to else html or "")


def test_damaged_archives_are_refused():
    record = warc.write_record(1, "u", b"payload", 7, warc.base32_sha1(hashlib.sha1(b"other").digest()), None, "2026-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="doesn't match"):
        list(warc.read_records(io.BytesIO(record)))
    with pytest.raises(ValueError, match="ends within"):
        list(warc.read_records(io.BytesIO(record[:-9])))


@pytest.mark.parametrize("block", [4, 10, 1 << 20])
def test_token_counts_across_blocks(spark, tmp_path, block):
    files = {"a": [1, 2, 0, 0, 3, 4, 5, 6, 7, 8, 9, 0], "b": [5] * 20, "c": [0], "d": []}
    paths = []
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
        paths.append((str(tmp_path / name), 2 * len(ids)))
    rows = token_counts.document_lengths(spark.createDataFrame(paths, "path string, bytes bigint"), 0, block_bytes=block).collect()
    got = {(os.path.basename(r.path), r.document): (r.start, r.n_tokens) for r in rows}
    assert got == {("a", 0): (0, 2), ("a", 1): (3, 0), ("a", 2): (4, 7), ("b", 0): (0, 20), ("c", 0): (0, 0)}


def test_grams_end_at_every_character():
    word, at, (one, two) = grams(["ab", "b"], range(1, 3))
    assert word.tolist() == [0, 0, 0, 0, 1, 1, 1] and at.tolist() == [0, 1, 2, 3, 0, 1, 2]
    assert one[2] == one[5] and two[2] != two[5] and two[3] == two[6]
