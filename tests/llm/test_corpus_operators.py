"""Corpus operators against brute force, exact round trips and held-out texts, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc
from collections import Counter, defaultdict
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from countwise.llm import bpe, exact_dedup, language, language_model, near_dedup, packing, quality, secrets, sharding, text_arrays, toxicity
from countwise.llm.components import connected

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Invented words, so that texts are long enough and differ.
RNG = np.random.default_rng(3)
VOCABULARY = ["".join(RNG.choice(list("abcdefghiklmnoprstu"), RNG.integers(2, 9))) for _ in range(400)]


def prose(n: int, seed: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(VOCABULARY, n))


def edited(text: str, changes: int, seed: int) -> str:
    words = text.split(" ")
    for at in np.random.default_rng(seed).integers(0, len(words), changes):
        words[at] = f"edit{seed}x{at}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    base = [prose(n, n) for n in (60, 90, 150, 400, 900)]
    texts = [None, "", " \t ", "one", "One", "a b c d", "A  b\nc d", "été ΣΑΣ 中文 ﬁ <|endoftext|>", *base]
    texts += [edited(b, c, 10 * i + c) for i, b in enumerate(base) for c in (1, 2, 4, 9)]
    texts += [base[1]] * 3 + [base[2].replace(" ", "\n")] + ["word " * 9000]
    # Ids repeat nowhere but in the last two rows, which are the same record twice.
    made = [(i, t, ("en", "fr", None)[i % 3], "s", len(t or "")) for i, t in enumerate(texts)]
    return [*made, (500, "repeated record", None, None, None), (500, "repeated record", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_encoding_equals_the_library_and_decodes(docs, rows, nothing, vocabulary):
    tool = Tokenizer.from_file(vocabulary)
    found = bpe.decode(bpe.encode(docs.select("doc_id", "text"), vocabulary), vocabulary).collect()
    texts = {r[0]: r[1] or "" for r in rows}
    for r in found:
        ids = tool.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == tool.decode(ids, skip_special_tokens=False)
    assert len(found) == len(rows) and bpe.encode(nothing, vocabulary).count() == 0


def test_words_seen_before_are_not_encoded_again(vocabulary, monkeypatch):
    tool = bpe.Encoder(vocabulary)
    texts = [" ".join(map(str, range(n, n + 250_000))) for n in (0, 250_000)]
    first = [tool.encode_all([t]) for t in texts]
    monkeypatch.setattr(tool, "_propose", None)
    assert [tool.encode_all([t]) for t in texts] == first


def test_packing_is_gapless_and_tight(docs, rows, nothing, vocabulary):
    tool = Tokenizer.from_file(vocabulary)
    placed = packing.pack(docs, vocabulary, capacity=256).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.length))
    for s in sequences.values():
        s.sort()
        assert [o for o, _ in s] == [0, *np.cumsum([n for _, n in s])[:-1]] and sum(n for _, n in s) <= 256
    lengths = Counter()
    for i, text, *_ in rows:
        lengths[i] += len(tool.encode(text or "", add_special_tokens=False).ids) + 1
    assert {i: sum(n for _, n in p) for i, p in pieces.items()} == lengths
    assert len(sequences) <= -(-sum(lengths.values()) // 256) + 2
    assert packing.pack(nothing, vocabulary).count() == 0


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda c: F.substring(F.unhex(F.md5(c)), 1, 1)])
def test_exact_copies_with_strong_and_clashing_digests(docs, rows, digest):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[normal(text)].append(i)
    expected = sorted((i, min(g), len(g)) for g in groups.values() for i in g)
    found = exact_dedup.find_copies(docs, digest=digest)
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found.collect()) == expected


def test_dropping_exact_copies_keeps_one_row_and_all_columns(docs, rows, nothing):
    docs = docs.withColumn("locator", F.lit("a column of the table"))
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r["locator"] for r in kept.select("locator").collect()} == {"a column of the table"}
    assert kept.count() == len({normal(r[1]) for r in rows})
    assert exact_dedup.drop_copies(nothing).count() == 0


def test_similarity_join_equals_brute_force(docs, rows, nothing):
    sets = {i: shingles(t) for i, t, *_ in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_dedup.join_similar(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), root[i]) for i, s in sets.items()}
    assert len({i for i in root if root[i] != i}) > 8 and near_dedup.join_similar(nothing).count() == 0


@pytest.mark.parametrize("block", [near_dedup.BLOCK_SETS, 5])
def test_every_link_of_near_copies_counts(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", block)
    base = [prose(n, n) for n in (120, 900)]
    texts = [edited(b, c, 40 * i + c) for i, b in enumerate(base) for c in (0, 1, 1, *range(1, 12))]
    texts += [None, "", "alone", prose(200, 5)]
    sets = [shingles(t) for t in texts]
    similar = [[bool(x) and 100 * len(x & y) >= 80 * len(x | y) for y in sets] for x in sets]
    expected = {i: max(0, sum(row) - 1) for i, row in enumerate(similar)}
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id: r.n_links for r in near_dedup.join_similar(docs).collect()} == expected
    assert max(expected.values()) > 8 and len(set(expected.values())) > 4


@pytest.mark.parametrize("common", [False, True])
def test_similar_sets_always_share_a_key(common):
    rng = np.random.default_rng(8)
    for size in [*range(5, 60), 150, 700]:
        a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        # Remove and add as many members as the threshold allows.
        out = (len(a) * 20 // 180) // 1
        b = np.unique(np.concatenate([a[out:], rng.integers(0, 2**63, out, dtype=np.uint64)]))
        if 100 * len(np.intersect1d(a, b)) < 80 * len(np.union1d(a, b)):
            continue
        keys, owner = near_dedup.keys_of([a, b], np.full(near_dedup.COUNTERS, common))
        assert set(keys[owner == 0]) & set(keys[owner == 1]), size


def test_components_reach_the_smallest_node(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (95, 100), (7, 7), (None, 3)]
    found = {r.node: r.root for r in connected(spark.createDataFrame(edges, "u bigint, v bigint")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {95: 90, 100: 90}


def test_quality_statistics_and_outliers(spark, nothing):
    def count(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)

    clean = [prose(120 + i, i) for i in range(60)]
    odd = [None, "", "a b a b a b c", "x\n \nx\nx", " ".join(f"{w}###" for w in prose(120, 5).split(" "))]
    texts = [*clean, *odd]
    rows = [(i, t, "en", None, 0) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, t in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == count(t)
    assert all(found[i].kept for i in range(60)) and not any(found[i].kept for i in range(60, 65))
    assert not found[64].base_failed and quality.judge_quality(nothing).count() == 0


def test_quality_rejects_outliers_up_to_a_large_minority(spark):
    # Made-up pages full of symbols: copies of one are a third, or two fifths, of a source; one is among three pages.
    bad = " ".join(f"{w}###" for w in prose(120, 5).split(" "))
    rows = [(prose(120 + i, i), source) for source, n in (("third", 60), ("more", 60), ("few", 2)) for i in range(n)]
    rows += [(bad, source) for source, n in (("third", 30), ("more", 40), ("few", 1)) for _ in range(n)]
    docs = spark.createDataFrame([(i, t, "en", source, 0) for i, (t, source) in enumerate(rows)], SCHEMA)
    kept = {r.doc_id for r in quality.judge_quality(docs).where("kept").collect()}
    assert kept == {i for i, (t, _) in enumerate(rows) if t != bad}


def test_word_model_is_normalised_and_counts_exactly(docs, rows, nothing):
    found = language_model.score_texts(docs, F.col("doc_id") % 4 == 0).collect()
    texts = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for i, t, *_ in rows}
    trained = Counter(w for i, t, *_ in rows if i % 4 for w in texts[i])
    total, kinds = sum(trained.values()), len(trained)
    for r in found:
        words = texts[r.doc_id]
        base = sum(np.log10((trained[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in trained for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert len(found) == len(rows) and language_model.score_texts(nothing, F.lit(False)).count() == 0


def plain_back_off(texts):
    """The probability of ``word`` after a context of up to two words, learned from lists of words, as a function."""
    grams = [Counter(), Counter(), Counter()]
    for text in texts:
        line = [START, START, *text, None]
        for i in range(2, len(line)):
            for n in range(3):
                grams[n][tuple(line[i - n : i + 1])] += 1
    total = sum(grams[0].values())
    followers = [defaultdict(dict) for _ in grams]
    for n in (1, 2):
        for gram, count in grams[n].items():
            followers[n][gram[:-1]][gram[-1]] = count
    cut = [None, *(language_model.discounts([sum(c == r for c in grams[n].values()) for r in range(1, 7)]) for n in (1, 2))]

    @cache
    def weight(context):
        seen, d = followers[len(context)][context], cut[len(context)]
        if not seen:
            return 1.0
        used = sum((d[c] if c <= 5 else 1) * c for c in seen.values()) / (sum(seen.values()) + 1)
        return (1 - used) / (1 - sum(p(w, context[1:]) for w in seen))

    @cache
    def p(word, context):
        if not context:
            return max(grams[0][word,], 1) / (total + 1)
        seen = followers[len(context)][context]
        if word in seen:
            c = seen[word]
            return (cut[len(context)][c] if c <= 5 else 1) * c / (sum(seen.values()) + 1)
        return weight(context) * p(word, context[1:])

    return p, [w for w, in grams[0]]


def test_triples_are_counted_alike_in_one_or_two_sorts():
    rng = np.random.default_rng(9)
    grams, trained = rng.integers(0, 12, (3, 3000)), rng.random(3000) < 0.8

    def counts(size):
        triples = object.__new__(language_model._Triples)
        triples.words = np.zeros(size, np.uint64)
        triples._count(grams, trained)
        pairs = list(zip(triples.first.tolist(), triples.second.tolist(), strict=True))
        contexts = list(zip(*(x.tolist() for x in triples.context_words), strict=True))
        of_triples = {(*contexts[c], pairs[p][1]): n for c, p, n in zip(triples.context, triples.pair, triples.count, strict=True)}
        return {k: n for k, n in of_triples.items() if n}, {k: n for k, n in zip(pairs, triples.pair_count, strict=True) if n}

    learned = [tuple(g) for g in grams[:, trained].T.tolist()]
    wanted = Counter(learned), Counter(g[1:] for g in learned)
    # Three numbers below the second size no longer fit in 64 bits.
    assert counts(12) == wanted and counts(1 << 22) == wanted


START = object()


@pytest.mark.parametrize("kinds", [12, 3000])
def test_word_scores_equal_a_plain_back_off_model(spark, kinds):
    # With 12 words, every word and many pairs are frequent enough to be spread over parts.
    rng = np.random.default_rng(kinds)
    texts = [[f"w{int(x)}" for x in rng.integers(0, kinds, n) ** 2 // kinds] for n in rng.integers(0, 60, 400)]
    texts += [["w1"] * 300, ["unseen"], ["w1", "unseen", "w2", "w1"]]
    rows = [(i, " ".join(t), None, None, 0) for i, t in enumerate(texts)]
    held_out = F.col("doc_id") >= 350
    score = {r.doc_id: r.score for r in language_model.score_texts(spark.createDataFrame(rows, SCHEMA), held_out).collect()}
    p, words = plain_back_off(texts[:350])
    for i, text in enumerate(texts):
        line = [START, START, *text, None]
        wanted = sum(np.log10(p(line[k], (line[k - 2], line[k - 1]))) for k in range(2, len(line)))
        assert score[i] == pytest.approx(wanted, rel=1e-9), i
    # After any context, the known words, the end and one unknown word add up to one.
    for context in [(START, START), (START, "w1"), ("w1", "w2"), ("w2", "unseen"), ("w1",), ()]:
        assert sum(p(w, context) for w in [*words, "unknown"]) == pytest.approx(1)


def test_backoff_tells_rare_words_apart(spark):
    # Among 1.7 million words, "low" comes 6 times and "high" 12 times, each before "a".
    filler = spark.range(17).select((F.col("id") + 10).alias("doc_id"), F.repeat(F.lit("a "), 100_000).alias("text"))
    rows = [(0, "low a " * 6 + "high a " * 12), (1, "new low"), (2, "new high")]
    docs = filler.union(spark.createDataFrame(rows, "doc_id bigint, text string"))
    scored = language_model.score_texts(docs, F.col("doc_id").isin(1, 2)).where("held_out").collect()
    score = {r.doc_id: r.score for r in scored}
    # The more frequent word is twice as likely, and leaves 1/13 instead of 1/7 to unseen followers such as the end.
    assert score[2] - score[1] == pytest.approx(np.log10(12 / 6 * 7 / 13))


def test_secrets_by_pattern_and_by_randomness(spark, nothing):
    # Invented credentials.
    key, token = "AKIA" + "Q7ZP2M4XK9R1T6WB", "q8Zr2Lw9XvT4bN7sKp3Yd6Hf"
    texts = [f"é password = 'hunter22' and {key}", "secret: abc", f"see {token} here", "deadbeef" * 3, "internationalization_of_words", None]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], SCHEMA)
    ordinary = spark.createDataFrame([(w + v, False) for w in VOCABULARY[:150] for v in VOCABULARY[150:160]], "value string, secret boolean")
    found = secrets.find_secrets(docs, secrets.train(ordinary.union(secrets.labelled_samples(docs.where("doc_id < 2")))))
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.secrets] for r in found.collect()}
    assert spans == {
        0: [("assign", "password = 'hunter22"), ("access", key)],
        1: [],
        2: [("random", token)],
        3: [("hex", "deadbeef" * 3)],
        4: [],
        5: [],
    }
    blanked = [r["text"] for r in secrets.redact(found).orderBy("doc_id").collect()]
    assert blanked[0] == "é [secret]' and [secret]" and blanked[2] == "see [secret] here" and blanked[5] is None
    assert secrets.find_secrets(nothing, np.zeros(64 * 64)).count() == 0


def test_secrets_of_a_very_long_text(spark):
    # Invented keys, one a line; every second one overlaps an assignment.
    text = "".join(f"{'token=' * (i % 2)}{i:032x}\nplain-words-joined-by-signs {i}\n" for i in range(40_000))
    docs = spark.createDataFrame([(1, text, "clash"), (1, text, "clash")], "doc_id bigint, text string, secrets string")
    found = secrets.find_secrets(docs, np.zeros(64 * 64))
    assert [r["n"] for r in found.select(F.size("secrets").alias("n")).collect()] == [60_000] * 2
    expected = "".join(f"[secret]\nplain-words-joined-by-signs {i}\n" for i in range(40_000))
    assert {r["text"] for r in secrets.redact(found).collect()} == {expected}


def test_random_tokens_are_found_in_the_texts_learned_from(spark):
    # Invented tokens: 400 different ones, and one in 300 copies.
    rng = np.random.default_rng(12)
    letters = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
    tokens = ["".join(rng.choice(letters, rng.integers(24, 41))) for _ in range(401)]
    tokens += tokens[-1:] * 299
    plain = ["-" * 40, "=" * 30, "/".join(VOCABULARY[:6]), "_".join(VOCABULARY[6:12]), "".join(VOCABULARY[12:16])]
    texts = [f"{prose(40, i)} {i * 7919} {t} {prose(9, 7000 + i).title()} {prose(9, 8000 + i).upper()}" for i, t in enumerate(tokens + plain)]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], SCHEMA)
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_samples(docs))).collect()
    spans = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.secrets] for r in found}
    assert spans == {i: [t] for i, t in enumerate(tokens)} | {len(tokens) + i: [] for i in range(len(plain))}


def test_toxicity_on_held_out_texts(spark, nothing):
    # "vilest" and "grubling" stand for insults.
    texts = [prose(40, i) + (f" {('vilest', 'grublings', 'grubling')[i % 3]} " if i % 4 == 0 else " ") + prose(30, 900 + i) for i in range(240)]
    docs = spark.createDataFrame([(i, t, "en", None, 0) for i, t in enumerate(texts)] + [(999, None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)], "doc_id bigint, toxic int")
    net = toxicity.train(docs, labels, F.col("doc_id") < 160)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, net).collect()}
    right = [(scores[i] >= 0.3) == (i % 4 == 0) for i in range(160, 240)]
    assert np.mean(right) > 0.9 and 0 <= scores[999] <= 1
    assert toxicity.score_toxicity(nothing, toxicity.train(nothing, labels)).count() == 0


def test_toxicity_learns_from_every_labelled_text(spark):
    # A rare language among many others has just enough examples for a threshold of its own.
    rows = [(i, f"{VOCABULARY[i % 300]} {'mean' if i % 2 else 'kind'} words", "rare" if i < 50 else "en", None, 0) for i in range(12_000)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(12_000)], "doc_id bigint, toxic int")
    net = toxicity.train(spark.createDataFrame(rows, SCHEMA), labels)
    assert set(net.thresholds) == {"rare", "en"}


def test_language_of_held_out_texts(spark, nothing):
    def text(letters, seed):
        rng = np.random.default_rng(seed)
        return " ".join("".join(rng.choice(list(letters), 5)) for _ in range(30))

    rows = [(i, text(("abcdeo", "xyzwuä")[i % 2], i), ("aa", "zz")[i % 2], None, 0) for i in range(60)]
    rows += [(100, None, "aa", None, 0), (101, "12 34 !", "zz", None, 0), (102, "abode", None, None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r for r in language.identify_language(docs, language.train(docs, F.col("doc_id") < 40)).collect()}
    assert all(found[i].lang_pred == ("aa", "zz")[i % 2] for i in range(60))
    assert found[100].lang_pred == found[101].lang_pred == "und" and found[102].lang_pred == "aa"
    assert language.identify_language(nothing, language.train(nothing)).count() == 0


def test_character_model_is_normalised():
    models = language.fit({"aa": ["abab baba abba"], "bb": ["bbbb ab"]})
    # After the same beginning, the known characters and one unknown share all the probability.
    after = np.exp(-models.word_scores([b"ab" + c for c in (b"a", b"b")])[0]).sum(0)
    assert (after < 1).all() and (after > 0).all()


def test_shards_have_near_equal_bytes_and_gapless_slots(spark, nothing):
    texts = ["copy"] * 700 + [prose(5 + i % 90, i) for i in range(900)] + [None]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], SCHEMA)
    found = sharding.assign_shards(docs, shards=7).collect()
    size, slots = Counter(), defaultdict(list)
    for r in found:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        assert r.size == len((texts[r.doc_id] or "").encode()) + 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) - min(size.values()) < 1200 and len(size) == 7 and len(found) == len(texts)
    assert sharding.assign_shards(nothing).count() == 0


def test_word_hashes_follow_the_text():
    w = language_model.words(pa.array(["The the\tTHE", None, "été", ""]))
    assert len(set(w.code[:3].tolist())) == 1 and w.bounds.tolist() == [0, 3, 3, 4, 4]
    assert hashlib.sha256(w.code.tobytes()).digest() == hashlib.sha256(language_model.words(pa.array(["the the the", "", "été"])).code.tobytes()).digest()


def test_tasks_over_texts_need_little_memory():
    texts = [prose(400, i) for i in range(2500)]
    columns = {"doc_id": range(len(texts)), "text": texts, "label": pa.array([i % 2 for i in range(len(texts))], pa.int32())}
    batch = pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})
    tasks = [
        (near_dedup._measure, 16),
        (partial(near_dedup._publish, common=np.zeros(near_dedup.COUNTERS, bool), parts=8), 48),
        (toxicity._count_features, 20),
    ]
    for task, most in tasks:
        tracemalloc.start()
        for _ in task([batch]):
            pass
        peak = tracemalloc.get_traced_memory()[1] / 1e6
        tracemalloc.stop()
        assert peak < most, task


def peak_mb(run) -> float:
    tracemalloc.start()
    run()
    peak = tracemalloc.get_traced_memory()[1] / 1e6
    tracemalloc.stop()
    return peak


def test_tasks_give_their_memory_back():
    def held() -> int:
        return int(re.search(r"Anonymous: +(\d+)", Path("/proc/self/smaps_rollup").read_text())[1]) // 1024

    def batches():
        made = [pa.RecordBatch.from_pydict({"text": [f"{i} " * 4000] * 1000}) for i in range(10, 30)]
        while made:
            yield made.pop()

    before = held()
    for part in text_arrays.chunks(batches()):
        assert part.num_rows
    assert held() - before < 60


def test_comparing_the_keys_of_a_part_needs_little_memory():
    rng = np.random.default_rng(3)
    blocks = [(0, rng.integers(-(2**31), 2**31, 100_000), rng.integers(0, 4000, 100_000), rng.integers(0, 2**60, 4000)) for _ in range(20)]
    kinds = (np.int32, np.uint16, np.int64)
    columns = zip(*[(part, *(x.astype(k).tobytes() for x, k in zip(packed, kinds, strict=True))) for part, *packed in blocks], strict=True)
    table = pa.table([pa.array(c) for c in columns], near_dedup.PUBLISHED)
    assert peak_mb(lambda: near_dedup._shared(table)) < 24
    # Each key that two sets share is reported for both.
    keys = np.concatenate([b[1] for b in blocks])
    assert sum(len(k) for k in near_dedup._shared(table).column("keys").to_pylist()) == sum(n for n in Counter(keys.tolist()).values() if n > 1)


def test_scoring_the_triples_of_a_part_needs_little_memory():
    texts = [prose(400, i) for i in range(2500)]
    held_out = pa.array([i % 10 == 0 for i in range(len(texts))])
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(len(texts))), "text": pa.array(texts), "held_out": held_out})
    none = np.zeros(0, np.uint64)
    table = pa.Table.from_batches(language_model._publish([batch], 1, none, none))
    frequent = language_model.Frequent(1_000_000, {}, {}, {})
    known = pa.table({"code": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
    survey = language_model._survey(frequent)(table, known).to_pylist()
    surveyed = table.append_column("survey", pa.array([survey] * table.num_rows))
    assert peak_mb(lambda: language_model._survey(frequent)(table, known)) < 90
    assert peak_mb(lambda: language_model._score(frequent)(surveyed, known)) < 100
