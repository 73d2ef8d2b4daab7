"""Exact copies, lexical search and vector codes against plain models, on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from snapmart.llm import exact_copies, lexical_search, vector_codes


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with copies, an empty and a missing one, a long one and a column that clashes."""
    rng = random.Random(8)
    words = ["ñandú", "Über", "a1", "B-2", "sun", "moon", "x_y", "ÉTÉ", "é", "rain", "7"] + [f"w{i}" for i in range(90)]
    texts = [" ".join(rng.choices(words, k=rng.choice((1, 3, 8, 30, 80)))) for _ in range(300)]
    texts += texts[:40] + texts[:5] * 30 + ["", None, None, " ", "...", "sun " * 50_000, "Sun", "sun"]
    return [(i * 7 % 997, text, "clash", "clash", "clash") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, mark string, word string, row string").repartition(5)


def copies_model(rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(text or "", []).append(i)
    return sorted((i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
                   hashlib.sha256((t or "").encode()).hexdigest()) for i, t, *_ in rows)


def test_exact_copies(docs, rows):
    assert sorted(map(tuple, exact_copies.exact_copies(docs).collect())) == copies_model(rows)


def test_exact_copies_between_many_small_senders_and_owners(docs, rows, monkeypatch):
    """Short fingerprints make many false suspects, which the texts clear."""
    for name, value in {"SENDER_BITS": 3, "OWNER_ROWS": 50, "VALUES_A_ROW": 2, "FILTER_BITS": 3}.items():
        monkeypatch.setattr(exact_copies, name, value)
    assert sorted(map(tuple, exact_copies.exact_copies(docs).collect())) == copies_model(rows)


def test_exact_copies_of_odd_rows(spark):
    """Missing ids are smaller than others, and one of several rows with the largest id stays."""
    odd = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (None, "b"), (None, "b"), (1, "c")],
                                "doc_id long, text string")
    got = exact_copies.exact_copies(odd).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in got) == Counter({
        (None, 3, 3, False): 1, (3, 3, 3, True): 1, (3, 3, 3, False): 1,
        (None, None, 2, True): 1, (None, None, 2, False): 1, (1, 1, 1, True): 1})
    assert exact_copies.exact_copies(odd.limit(0)).count() == 0


def test_golomb_codes_round_trip():
    rng = np.random.default_rng(2)
    for n, top in ((1, 1), (1, 10**12), (500, 600), (5000, 10**9), (3, 10**15)):
        values = np.unique(rng.integers(0, top, n, dtype=np.uint64))
        code = exact_copies.golomb_encode(values)
        assert (exact_copies.golomb_decode(len(values), *code) == values).all()
    assert sum(map(len, exact_copies.golomb_encode(np.arange(0, 1024 * 5000, 1024, dtype=np.uint64))[1:])) < 8000


def ranking_model(docs, items, k):
    def terms(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    held = [(i, Counter(terms(t))) for i, t, *_ in docs]
    n, length = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 25 + 75 * c.total() * n // length
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                    for t in terms(text))
            if s > 0:
                scores.append((-s, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_lexical_search(spark, docs, rows, monkeypatch, small):
    """Also with tiny tiles and a weight limit that cuts every item into several matrices."""
    if small:
        for name, value in {"TILE_TERMS": 3, "TILE_WIDTH": 4, "TILE_ROWS": 7, "ITEM_BLOCK": 5,
                            "WEIGHT_LIMIT": 9000}.items():
            monkeypatch.setattr(lexical_search, name, value)
    items = [(i, text) for i, (_, text, *_) in enumerate(rows[:12])]
    items += [(50, "sun Sun SUN moon"), (51, "unheard"), (52, ""), (53, None), (54, "-- ÉTÉ été"), (55, "sun " * 3000)]
    found = lexical_search.rank_documents(docs, spark.createDataFrame(items + items[:1], "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == ranking_model(rows, items, 10)


def test_lexical_search_of_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "sun")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0


def codes_model(rows, parts, entries, rounds):
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for i, v, _ in kept}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in cut.values():
                members[nearest(v[p], book)[1]].append(v[p])
            books[p] = [tuple(sum(c) // len(m) for c in zip(*m)) if m else e for m, e in zip(members, book)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    totals = Counter()
    for i, _, label in kept:
        totals[label] += sum(d for d, _ in found[i])
    sha = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((i, "".join(f"{k:02x}" for _, k in found[i]), sum(d for d, _ in found[i]), totals[label], sha)
                  for i, _, label in kept)


@pytest.mark.parametrize("count", [9, 400])
def test_vector_codes(spark, count):
    rng = np.random.default_rng(3)
    rows = [(int(i), [float(x) for x in np.float32(rng.integers(-9, 9, 32) / 40)], [None, 1, 2][i % 3])
            for i in rng.permutation(count)]
    rows += [(900, None, 1), (901, [], 1), (902, [None] + [1.0] * 31, 1), (903, [float("nan")] * 32, 2),
             (904, [float("inf")] * 32, 2), (905, [0.0] * 32, 7)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)
    got = vector_codes.compress_vectors(table.withColumn("code", table["vec_id"]), entries=20)
    assert sorted(map(tuple, got.collect())) == codes_model(rows, 16, 20, 2)


def test_vector_codes_of_odd_rows(spark):
    """Short vectors are filled with zeros, huge components held in range, repeated rows and missing ids kept."""
    rows = [(1, [0.5], 1), (1, [0.5], 1), (None, [0.5] + [0.0] * 16, 1), (2, [1e30] * 3, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = vector_codes.compress_vectors(table).collect()
    assert sorted((r["vec_id"] or 0, r["code"], r["error"]) for r in got) == [
        (0, "0" * 32, 0), (1, "0" * 32, 0), (1, "0" * 32, 0), (2, "02" * 2 + "00" * 14, 0)]
    assert vector_codes.compress_vectors(table.limit(0)).count() == 0


def test_balls_save_comparisons():
    rng = np.random.default_rng(1)
    book = rng.integers(-1000, 1000, (64, 4))
    near = rng.integers(0, 64, 5000)
    x = book[near] + rng.integers(-40, 40, (5000, 4))
    best, least, compared = vector_codes.nearest_entries(x, book, near)
    every = ((x[:, None] - book) ** 2).sum(2)
    assert (best == every.argmin(1)).all() and (least == every.min(1)).all()
    assert compared < 5000 * 5
