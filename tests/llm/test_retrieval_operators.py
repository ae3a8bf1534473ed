"""Hard negatives, fingerprints and ranked search against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from countwise.llm import fingerprints, hard_negatives, lexical_search, queries
from countwise.llm.successors import with_successors

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SPACE = r"[\x20\x09-\x0D]+"


def prose(n: int, seed: int, words: int = 300) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"w{k}" for k in (words * rng.random(n) ** 2).astype(int))


# ---- hard negatives


def brute_negatives(rows, anchor_every):
    rows = [
        (i, y, [math.floor(256 * x) for x in v])
        for i, y, v in rows
        if None not in (i, y, v) and v and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for i, y, v in rows:
        if i % anchor_every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), j, z) for j, z, w in rows if j != i and len(w) == len(v))
        for s, p, _ in [r for r in scored if r[2] == y][:5]:
            inside = [(n, t) for t, n, z in scored if z != y and 50 * -s <= 100 * -t <= 95 * -s][:3]
            found += [(i, p, k, n, -s, -t) for k, (n, t) in enumerate(inside, 1)]
    return sorted(found)


@pytest.mark.parametrize("anchor_bytes", [3000, 1 << 24])
def test_hard_negatives_equal_brute_force(spark, anchor_bytes, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 12))
    rows = [(i, int(i % 4), (centres[i % 4] + centres[(i + 1) % 4] * 0.8 + rng.normal(size=12)).tolist()) for i in range(600)]
    same = rows[8][2]
    rows += [(1000 + i, i % 2, same) for i in range(80)]  # ties, in two labels
    rows += [(2000, None, same), (2010, 1, None), (2020, 1, [*same[:-1], None]), (2030, 1, [*same[:-1], float("nan")])]
    rows += [(2040, 1, [float("inf"), *same[1:]]), (2050, 1, []), (2060, 3, [0.0] * 12), (2070, 9, same), (None, 1, same)]
    rows += [(3000, 1, [1.0, 2.0]), (3001, 1, [1.0, 1.0]), (3002, 2, [1.0, 0.8]), (3010, 7, [1.0])]  # other dimensions
    items = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>").withColumn("rank", F.lit("clash"))
    # Several rounds of anchors must add up to one result.
    monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", anchor_bytes)
    mined = hard_negatives.mine_hard_negatives(items.repartition(5), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in mined.collect()) == brute_negatives(rows, 10)


def test_hard_negatives_without_rows_or_anchors(spark):
    items = spark.createDataFrame([(1, 1, [1.0])], "vec_id bigint, label int, embedding array<float>")
    assert hard_negatives.mine_hard_negatives(items, F.lit(False)).count() == 0
    assert hard_negatives.mine_hard_negatives(items.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(items, F.lit(True)).count() == 0


# ---- ranked search


def brute_ranking(docs, items, k):
    def terms(text):
        return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counted = [(i, Counter(terms(t))) for i, t in docs]
    size, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    postings = defaultdict(list)
    for at, (_, c) in enumerate(counted):
        for term, n in c.items():
            postings[term].append((at, n))
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(terms(text))
    found = []
    for item, words in wanted.items():
        scores = Counter()
        for w in words:
            weight = math.floor(1000 * math.log((2 * size + 2) / (2 * len(postings[w]) + 1)))
            for at, n in postings[w]:
                length = 50 + 50 * sum(counted[at][1].values()) * size // total
                scores[at] += weight * (1_000_000_000 * n // (1000 * n + 20 * length))
        best = sorted((-s, docs[at][0]) for at, s in scores.items() if s > 0)[:k]
        found += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(best, 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("segment_terms", [500, 1 << 22])
def test_ranked_search_equals_brute_force(spark, segment_terms):
    docs = [(i, prose(5 + i % 90, i)) for i in range(700)]
    docs += [(1000 + i, "Copied text, W3 w4; W3!") for i in range(200)]  # ties
    docs += [(2000, None), (2001, ""), (2002, " ,;- "), (2003, "É été ΣΑΣ 中文 x_y"), (2004, "w1 " * 40_000 + "rare")]
    items = [(i, prose(12, 5000 + i)) for i in range(30)] + [(40, "RARE été 中文 X"), (41, "unseen"), (42, None), (43, "w3"), (43, "w4 w3")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("segment", F.lit("clash"))
    index = lexical_search.build_index(table.repartition(3), segment_terms)
    found = lexical_search.search(index, spark.createDataFrame(items, "item_id bigint, text string"), k=20)
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute_ranking(docs, items, 20)


def test_ranked_search_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert lexical_search.search(lexical_search.build_index(docs.limit(0)), items).count() == 0
    assert lexical_search.search(lexical_search.build_index(docs), items.limit(0)).count() == 0
    assert lexical_search.search(lexical_search.build_index(docs.where("text is null")), items).count() == 0


def test_packed_numbers_come_back():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**21 - 1, 2**21, 2**28, 2**31 - 1])
    assert lexical_search.unpack_numbers(lexical_search.pack_numbers(values)[0]).tolist() == values.tolist()


# ---- fingerprints


def test_anchors_do_not_depend_on_what_surrounds_them(spark):
    passage = prose(200, 1, 5000)
    texts = {"alone": passage, "within": f"{prose(70, 2, 5000)} {passage}\n{prose(90, 3, 5000)}", "other": prose(300, 4, 5000)}
    rows = spark.createDataFrame(list(texts.items()), "name string, text string").withColumn("anchors", F.lit("clash"))
    found = {r["name"]: r["anchors"] for r in fingerprints.add_anchors(rows).collect()}
    places = {a["hash"]: a["position"] for a in found["within"]}
    assert len(found["alone"]) > 20
    assert {places[a["hash"]] - a["position"] for a in found["alone"]} == {70}
    assert not {a["hash"] for a in found["alone"]} & {a["hash"] for a in found["other"]}


def test_anchors_are_runs_with_their_least_pair_at_an_end(spark):
    words = prose(400, 9, 60).split()
    rows = spark.createDataFrame([(" ".join(words),)], "text string")
    pairs = spark.createDataFrame(list(zip(words, [*words[1:], None], strict=True)), "a string, b string").coalesce(1)
    hashes = [r[0] for r in pairs.select(F.xxhash64("a", "b")).collect()]
    runs = [hashes[i : i + fingerprints.INNER_RUNS] for i in range(len(words) - fingerprints.RUN_WORDS + 1)]
    expected = [i for i, r in enumerate(runs) if min(r) in (r[0], r[-1])]
    assert [a["position"] for a in fingerprints.add_anchors(rows).first()["anchors"]] == expected


@pytest.mark.parametrize("n", [0, 1, 2, 1700])
def test_edited_fingerprints(spark, tmp_path, n):
    odd = [None, "", "x", " ", "é中𝒳 two", "a b c d e f g h i", "long " * 30_000]
    rows = [(i * i, (odd[i] if i < len(odd) else prose(i % 70, i % 900)), "clash") for i in range(n)]
    spark.createDataFrame(rows, "doc_id bigint, text string, edited string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in queries.edited_fingerprints(spark, str(tmp_path)).collect()}
    assert len(found) == n
    texts = [(i, t or "") for i, t, _ in sorted(rows, reverse=True)]
    by_text: dict[str, str] = {}
    for (doc, text), (_, following) in zip(texts, texts[1:] + texts[:1], strict=True):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        r = found[doc]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert by_text.setdefault(text, r["fingerprint"]) == r["fingerprint"]
        assert 0 <= r["near_next"] <= 1 and 0 <= r["near_edited"] <= 1
        if text == following:
            assert r["near_next"] == 1
    if n > 100:
        assert np.mean([r["near_edited"] > r["near_next"] + 0.1 for r in found.values() if r["n_chars"] > 150]) > 0.95


def test_successors_with_repeated_and_null_keys(spark):
    keys = [None, None, *range(0, 3000, 2), *[500] * 700]
    rows = spark.createDataFrame([(k, str(i)) for i, k in enumerate(keys)], "key bigint, name string").repartition(4)
    placed, order = with_successors(rows, "key", then="name")
    pairs = placed.select("guest", "name", F.lead("name").over(order).alias("after")).where("not guest").collect()
    names = [str(i) for i, _ in sorted(enumerate(keys), key=lambda x: (x[1] is None, -(x[1] or 0), str(x[0])))]
    assert {r["name"]: r["after"] for r in pairs} == dict(zip(names, names[1:] + names[:1], strict=True))
    assert len(pairs) == len(keys)
