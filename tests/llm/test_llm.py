"""The text operators against plain models, on small made-up texts with odd rows."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from snapmart.llm import (html_text, kneser_ney, mixing, neighbours, ngram_join, packing, pii, quality,
                          repeats)

SCHEMA = "doc_id long, text string, source string, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, short ones, an empty one, a NULL and a clashing column."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice((3, 6, 9, 12, 60, 90)))) for _ in range(60)]
    for text in list(texts):
        parts = text.split()
        parts[rng.randrange(len(parts))] = "edited"
        texts += [" ".join(parts), text + " more", text.upper()]
    texts += [None, "", " \n", "one", "ONE", texts[0], "a b c d e " * 80]
    return [(i, t, ["x", "y", None][i % 3], "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicate_groups(docs, rows, empty):
    sets = {}
    for i, text, *_ in rows:
        w = WORD.findall((text or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    got = {r[0]: tuple(r[1:]) for r in ngram_join.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert ngram_join.near_duplicate_groups(empty).count() == 0


def test_near_duplicate_steps_are_stored_by_column(docs):
    assert all(file.endswith(".parquet") for file in ngram_join.near_duplicate_groups(docs).inputFiles() or [""])


def test_repeated_passages_are_cut(docs, rows, empty):
    length = 40
    texts = [(t or "").encode() for _, t, *_ in rows]
    seen = Counter(t[p:p + length] for t in texts for p in range(len(t) - length + 1))
    cut = repeats.remove_repeats(docs, length).persist()
    got = {r[0]: tuple(r[1:]) for r in repeats.removal_digests(cut).collect()}
    left = {r["doc_id"]: r for r in cut.collect()}
    for i, text in enumerate(texts):
        gone = np.zeros(len(text) + 1, bool)
        for p in range(len(text) - length + 1):
            if seen[text[p:p + length]] > 1:
                gone[p:p + length] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = int(np.count_nonzero(gone[:-1] & ~gone[1:]))
        assert got[i] == (len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
        assert left[i]["kept"] == kept and all(gone[s["start"]:s["end"]].all() for s in left[i]["removed"])
    assert repeats.remove_repeats(empty, length).count() == 0


def test_crowded_anchors_are_counted_apart(docs, spark, monkeypatch):
    want = set(repeats.removal_digests(repeats.remove_repeats(docs, 40)).collect())
    assert set(repeats.removal_digests(repeats.remove_repeats(docs, 40, most_places=2)).collect()) == want
    # One made-up passage in many texts, each with other words around it.
    texts = [(i, f"{i * 7919} " * 9 + "the same notice " * 4 + f" {i * 104729}" * 9) for i in range(300)]
    contexts = []
    monkeypatch.setattr(repeats, "repeats_by_count", lambda texts, *more, real=repeats.repeats_by_count: (
        contexts.append(texts.count()), real(texts, *more))[1])
    got = repeats.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string"), 60, most_places=100).collect()
    assert contexts == [300] and all(len(r["kept"]) <= len(texts[r["doc_id"]][1]) - 64 for r in got)


def test_texts_are_sent_once_for_the_cuts(docs):
    cut = repeats.remove_repeats(docs, 40)
    cut.collect()
    plan = cut._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("ReusedExchange") == 1 and plan.count("Exchange hashpartitioning(row#") == 2


def test_mix_meets_targets(docs, empty):
    mixed = mixing.mix_sources(docs, mixing.word_count("text")).toPandas()
    assert mixed["copies"].max() <= 2
    assert mixed.groupby("source", dropna=False)["target"].first().sum() == pytest.approx(1.5 * mixed["size"].sum())
    for _, own in mixed.groupby("source", dropna=False):
        assert (own["size"] * own["copies"]).sum() == pytest.approx(own["target"].iloc[0], abs=3)
    assert mixing.mix_sources(empty, mixing.word_count("text")).count() == 0


def test_mix_is_the_same_without_broadcasts(docs, monkeypatch):
    want = Counter(map(tuple, mixing.mix_sources(docs, mixing.word_count("text")).select("doc_id", "target", "copies").collect()))
    monkeypatch.setattr(mixing, "BROADCAST_ROWS", 0)
    got = mixing.mix_sources(docs, mixing.word_count("text")).select("doc_id", "target", "copies").collect()
    assert Counter(map(tuple, got)) == want and sum(want.values()) == docs.count()


def test_packing_plan_places_every_piece_once():
    rng = np.random.default_rng(1)
    for capacity in (7, 50):
        counts = dict(enumerate(rng.integers(0, 30, capacity + 1).tolist()))
        counts.pop(0)
        used = Counter()
        for length, first, last, sequence, width, offset in packing.plan_packing(counts, capacity):
            for n in range(last - first):
                start = offset + n // width * length
                for place in range(start, start + length):
                    used[sequence + n % width, place] += 1
        assert set(used.values()) == {1} and max(p for _, p in used) < capacity
        assert len(used) == sum(length * n for length, n in counts.items())


def test_word_ids_equal_whole_text_ids(rows):
    words = packing.WordTokenizer(packing.tokenizer_file())
    texts = ["a~b ~ c", "x<|endoftext|>y", "it's\x1cso\x85 now", "é é", *[r[1] or "" for r in rows[:20]], ""]
    for run in packing.text_runs(iter(texts), 100):
        for text, ids in zip(run, words.encode(run), strict=True):
            whole = words.tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u4").tolist() == whole


def test_packed_pieces_hold_their_tokens(spark):
    text = "some words of a text " * 9
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    pieces = packing.token_pieces(docs, packing.tokenizer_file(), capacity=16).persist()
    packed = packing.pack_pieces(pieces, 16).orderBy("doc_id", "piece").collect()
    whole = packing.WordTokenizer(packing.tokenizer_file()).tokenizer.encode(text, add_special_tokens=False).ids
    assert sum((r["ids"] for r in packed if r["doc_id"] == 1), []) == [*whole, packing.END_ID]
    assert packed[-1]["ids"] == [packing.END_ID] and all(len(r["ids"]) == r["length"] for r in packed)
    sums = [r[0] for r in pieces.orderBy("doc_id", "piece").select(packing.ids_crc32("ids")).collect()]
    assert sums == [zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in packed]


def test_fixed_personal_data(spark):
    # Made-up personal data.
    texts = ["mail a.b@c.example.com, ip 1.2.3.4.5 999.1.1.1", "card 4111 1111 1111 1111 or 4111111111111112",
             "😀 +1 (555) 123-4567", None, "", "1 " * 500]
    found = pii.personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                               {kind: [] for kind in pii.KINDS})
    got = [tuple(r) for r in found.orderBy("doc_id").select(pii.spans_text("_fixed"), pii.redacted("text")).collect()]
    assert got[0] == ("email:5:22,ip:27:34", "mail [email], ip [ip].5 999.1.1.1")
    assert got[1][0] == "card:5:24" and got[2] == ("phone:2:19", "😀 [phone]")
    assert [g[0] for g in got[3:]] == ["", "", ""] and got[3][1] is None


def test_phones_and_cards_in_short_groups(spark):
    # Made-up personal data.
    texts = ["+33 1 42 68 53 00", "+420 123 456 789", "41 11 11 11 11 11 11 11"]
    found = pii.personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                               {kind: [] for kind in pii.KINDS})
    assert [r[0] for r in found.orderBy("doc_id").select(pii.redacted("text")).collect()] == ["[phone]"] * 2 + ["[card]"]


def test_phones_without_country_code_are_selected(spark):
    # Made-up telephone numbers, half of them without a country code, and made-up keys.
    texts = [f"call {'+1 ' if i % 2 else ''}(555) {100 + i}-4567 now, key=a{10 ** 9 + i}f" for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pii.personal_spans(docs, pii.train_selector(docs)).select("doc_id", pii.redacted("text")).collect()
    assert all(text == f"call [phone] now, key=a{10 ** 9 + i}f" for i, text in found)


def test_page_text():
    # A made-up page with the usual surroundings.
    page = """<html><head><title>T</title></head><body><ul class=menu><li><a href=/>Home</a></ul>
      <div><h1>Title</h1><p>First &amp; <b>long</b> enough\n text of the page.<p>Second one, <span class="ad">buy</span>also long.
      </div><div class="comments"><p>I like it very much indeed.</p></div><footer>End</footer>"""
    assert html_text.main_text(page) == "Title\nFirst & long enough text of the page.\nSecond one, also long."
    deep = "<div>" * 5000 + "<p>" + "A deep but long enough text of the page. " * 9 + "</p>" + "</div>" * 5000
    assert html_text.main_text(f"<body>{deep}</body>").startswith("A deep but long")
    named = page.replace("Second one", "<i class='ad-hoc'>Second</i> one").replace("<p>", "<p class='share-price'>")
    assert html_text.main_text(named) == html_text.main_text(page)
    assert html_text.main_text(None) == html_text.main_text("") == ""


@pytest.mark.parametrize("wrapper", ["div class='content has-sidebar'", "div class=no-sidebar", "form action=/"])
def test_page_text_in_doubtful_wrappers(wrapper):
    # A made-up page.
    page = f"""<body><{wrapper}><div class='entry-header'><h1>Title</h1></div><div><p>First long enough text of the page.
      <p>Second one, also long enough.</div><div class=sidebar><p>Other things.</div></{wrapper.split()[0]}></body>"""
    assert html_text.main_text(page) == "Title\nFirst long enough text of the page.\nSecond one, also long enough."


def test_neighbours_are_exact_when_all_cells_are_visited(spark):
    x = np.random.default_rng(2).normal(size=(300, 6)).round(1)
    x[50:80] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 6), (902, [float("nan")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, neighbours.F.col("vec_id") % 100 == 0, centroids=4, visited_share=1.0)
    by_query = {q: list(g.sort_values("rank")["vec_id"]) for q, g in got.toPandas().groupby("query_id")}
    for q in (0, 100, 200):
        d = np.sqrt(((x - x[q]) ** 2).sum(1))
        assert by_query[q] == [i for i in np.lexsort((np.arange(300), d)) if i != q][:10]
    assert set(by_query) == {0, 100, 200}


def test_neighbours_by_default_are_mostly_the_true_ones(spark):
    rng = np.random.default_rng(5)
    x, short = rng.normal(size=(4000, 16)), rng.normal(size=(30, 4))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000 + i, v.tolist()) for i, v in enumerate(short)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, neighbours.F.col("vec_id") % 100 == 0)
    found = got.toPandas().groupby("query_id")["vec_id"].apply(set)
    hits = [len(found[q] & set(np.argsort(((x - x[q]) ** 2).sum(1))[1:11].tolist())) for q in range(0, 4000, 100)]
    assert np.mean(hits) >= 9
    # Vectors of another length are searched among their own.
    assert found[5000] == set((5000 + np.argsort(((short - short[0]) ** 2).sum(1))[1:11]).tolist())
    assert neighbours.nearest_neighbours(table.limit(0), neighbours.F.lit(True)).count() == 0


def test_only_visited_cells_are_compared(monkeypatch):
    rng = np.random.default_rng(6)
    x, cells = rng.normal(size=(500, 4)), rng.integers(0, 20, 500)
    pairs = []
    monkeypatch.setattr(neighbours, "_squares", lambda a, b, real=neighbours._squares: (
        pairs.append(len(a) * len(b)), real(a, b))[1])
    visits = [np.array([1, 2]), np.array([2, 19, 77])]
    queries, found, _ = neighbours.Tile(np.arange(500), x, cells).nearest(np.array([900, 901]), x[:2], visits, 10)
    assert sum(pairs) == sum(int(np.isin(cells, v).sum()) for v in visits)
    assert all(cells[f] in visits[q - 900] for q, f in zip(queries, found, strict=True)) and len(found) == 20


def test_repeated_vectors_take_one_place(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 41)] + [(2, [2.0, 1.0])] * 1500 + [(3, [3.0, 1 + i / 99]) for i in range(30)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    got = neighbours.nearest_neighbours(table, neighbours.F.col("vec_id") == 1, centroids=4)
    assert [r["vec_id"] for r in got.orderBy("rank").collect()] == list(range(2, 12))


def test_one_row_of_each_group_stays_without_ids(spark):
    texts = ["a b c d e f g", "h i j k l m n", None, "o p q r s t u"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (None, None), (7, texts[3]), (7, texts[0]), (7, "v w x y z")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter((*rows[i], "x") for i in (1, 3, 4, 5, 6))


def test_word_pair_scores(docs, rows, empty, spark):
    model = kneser_ney.train_word_pairs(docs)
    tokens = [WORD.findall((t or "").lower()) + ["end"] for _, t, *_ in rows]
    assert (model.tokens, model.types) == (sum(map(len, tokens)), len({w for t in tokens for w in t[:-1]}) + 1)
    got = docs.select("doc_id", kneser_ney.text_scores("text", model).alias("s")).select("doc_id", "s.*").toPandas()
    assert (got["n_tokens"] == got["n_known"]).all() and got["score"].sum() > got["base_score"].sum()
    model.remove(spark)
    assert kneser_ney.train_word_pairs(empty).tokens == 0


def test_quality_learns_marks(spark, empty):
    rng = random.Random(3)
    texts = [(i, " ".join(rng.choices("ab cd ef gh ij".split(), k=30)) + ("!! " * 9 if i % 2 else "")) for i in range(400)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    labels = table.selectExpr("doc_id", "cast(1 - doc_id % 2 as int) as quality")
    weights = quality.train_quality(table.where("doc_id < 300"), labels)
    got = table.where("doc_id >= 300").select("doc_id", quality.quality_score("text", weights, spark).alias("p")).collect()
    assert min(r["p"] for r in got if r["doc_id"] % 2 == 0) > max(r["p"] for r in got if r["doc_id"] % 2)
    assert not quality.train_quality(empty, labels.limit(0)).any()
