"""The training-data operators against brute force, exact round trips and small made-up rows."""

from __future__ import annotations

import collections
import itertools
import os
import random

import numpy as np
import pytest

from classlens.llm import bpe, groups, near_duplicates, neighbours, packing, passages, quality, repeated_bytes, simhash, toxicity, url_rules

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
ODD_TEXTS = [None, "", " ", "x", "é日本", "word " * 3000, "a" * 5000, "same text here", "same text here"]


def letters(rng, n, alphabet="abcdefghijklm"):
    return " ".join("".join(rng.choice(alphabet) for _ in range(6)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, long and repeated texts, repeated and missing ids, and columns named like results."""
    rows = [(i, t, 0.5, "old", 1) for i, t in enumerate(ODD_TEXTS)] + [(0, None, 0.5, "old", 1), (None, "no id", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, fingerprint string, links int")


@pytest.fixture(scope="module")
def none(odd):
    return odd.where("doc_id < 0")


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/1", "allow")], "host string, path string, verdict string")
    urls = {
        "http://A.org/x/2?q": ("a.org", "/x/2", "a.org/x/", "block"),
        "http://b.a.org/x/12#t": ("b.a.org", "/x/12", "a.org/x/1", "allow"),
        "http://ba.org/x/": ("ba.org", "/x/", "org/", "allow"),
        "http://a.org": ("a.org", "", None, "review"),
        "a.org/x/": ("", "", None, "review"),
        None: ("", "", None, "review"),
    }
    pages = spark.createDataFrame([(u, "old") for u in urls] * 2, "url string, rule string")
    found = url_rules.judge_urls(pages, rules, default="review").collect()
    assert len(found) == 2 * len(urls)
    for r in found:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == urls[r["url"]]


def test_repeated_bytes_match_brute_force(spark):
    rng = random.Random(1)
    shared = ["".join(rng.choice("abcdé ") for _ in range(n)) for n in (39, 40, 41, 90)]
    texts = ["".join(rng.choice("xyz") for _ in range(rng.choice([0, 5, 60]))) + rng.choice(shared)[rng.choice([0, 3]) :] + rng.choice("pq") for _ in range(60)]
    texts += ["ab" * 80, None, "", texts[0], "q" * 41]
    data = [(t or "").encode() for t in texts]
    counts = collections.Counter(d[i : i + 40] for d in data for i in range(len(d) - 39))
    found = repeated_bytes.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), length=40)
    for r in found.collect():
        d = data[r["doc_id"]]
        keep = np.ones(len(d), bool)
        for i in range(len(d) - 39):
            if counts[d[i : i + 40]] > 1:
                keep[i : i + 40] = False
        assert r["kept"] == np.frombuffer(d, np.uint8)[keep].tobytes()
        assert len(r["removed"]) == len(repeated_bytes.runs(~keep))


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_byte_pairs_match_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    ours, theirs, rng = bpe.coder(path), Tokenizer.from_file(path), random.Random(2)
    texts = ["", "x<|endoftext|>é", "ΟΔΟΣ İ \x1cfoo\x85"] + ["".join(rng.choice(a) for _ in range(n)) for a in ("the", "ab!?", "日é'sT ") for n in (3, 70, 9000)]
    for text, ids in zip(texts, ours.encode_all(texts)):
        expected = theirs.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert ours.decode(ids) == theirs.decode(expected, skip_special_tokens=False)


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_packing_keeps_every_token_once(odd):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    pieces = packing.pack_documents(odd.where("doc_id > 0"), path, path.replace(".json", ".tiktoken"), max_tokens=64).collect()
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    docs = collections.defaultdict(bytes)
    for p in sorted(pieces, key=lambda p: p["start"]):
        assert p["length"] in {1 << i for i in range(7)} and len(p["ids"]) == 4 * p["length"] and p["start"] == len(docs[p["doc_id"]]) // 4
        docs[p["doc_id"]] += bytes(p["ids"])
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(ODD_TEXTS[1:], 1):
        assert np.frombuffer(docs[i], "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    rng, texts = random.Random(3), []
    for _ in range(12):
        words = letters(rng, 60).split()
        for _ in range(rng.choice([1, 3, 12])):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(60)] = "edited"
            texts.append(" ".join(copy))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(56)} for t in texts]
    alike = np.array([[len(a & b) / len(a | b) >= 0.8 - 1e-9 for b in sets] for a in sets])
    reach = np.linalg.matrix_power(alike.astype(float), len(texts)) > 0
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in found:
        assert r["links"] == alike[r["doc_id"]].sum() - 1 and r["class_id"] == reach[r["doc_id"]].argmax()


def test_texts_at_the_threshold_meet():
    """Of pairs that share just 80 of 100 shingles, nearly all have a key in common."""
    shingles = np.random.default_rng(5).integers(0, 2**32, (3000, 100), dtype=np.uint32)
    keys = [near_duplicates.trie_keys([np.sort(s[part]) for s in shingles], near_duplicates.prefix_length(0.8)) for part in (slice(0, 90), slice(10, 100))]
    assert (keys[0] == keys[1]).any(1).mean() > 0.995


def test_unlike_pages_with_one_template_stay_apart(spark, monkeypatch):
    """Pages that share 60 of 90 words meet in many small buckets; only the copies among them are linked."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rng = random.Random(8)
    template = letters(rng, 60)
    texts = [f"{template} {letters(rng, 30)}" for _ in range(300)]
    texts += [text + " end" for text in texts[:5]]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i % 300 for i in range(305)}
    assert sum(r["links"] for r in found) == 10


def test_word_order_counts_in_short_texts():
    texts = [b"dog bites man", b"man bites dog", b"Dog bites man!", b"", b"man", b"one two three four five"]
    sets = near_duplicates.shingle_sets(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    assert [len(s) for s in sets] == [1, 1, 1, 0, 1, 1]
    assert sets[0] == sets[2] != sets[1]


def test_long_chain_is_one_group(spark):
    links = spark.range(200).selectExpr("id as a", "id + 1 as b")
    assert {r["group"] for r in groups.connected_groups(links).collect()} == {0}


def test_edited_passage_is_found_and_cut(spark):
    rng = random.Random(4)
    passage = letters(rng, 60).split()
    edited = [*passage[:30], "new", *passage[31:]]
    texts = [" ".join([letters(rng, 40), *p, letters(rng, 40)]) for p in (passage, passage, edited)] + [letters(rng, 200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = passages.repeated_passages(docs)
    assert sorted((r["doc_id"], r["source_id"]) for r in found.collect()) == [(1, 0), (2, 0)]
    left = {r["doc_id"]: r["text"] for r in passages.without_passages(docs, found).collect()}
    assert left[0] == texts[0] and left[3] == texts[3]
    assert all(85 <= len(left[i].split()) <= 102 for i in (1, 2))


def test_cutting_passages_shuffles_each_text_once(spark, tmp_path, capsys):
    rows = [(0, "a b c d", "x"), (1, "a b c d", None), (1, "e f g", "y"), (2, None, "z"), (None, "no id", "z")]
    spark.createDataFrame(rows, "doc_id long, text string, other string").write.parquet(str(tmp_path / "docs"))
    found = spark.createDataFrame([(1, 1, 3)], "doc_id long, first_word long, end_word long")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for passages too many to broadcast
    try:
        cut = passages.without_passages(spark.read.parquet(str(tmp_path / "docs")), found)
        cut.explain()
        assert capsys.readouterr().out.count("FileScan parquet") == 1
        left = [(0, "a b c d", "x"), (1, "a  d", None), (1, "e ", "y"), (2, None, "z"), (None, "no id", "z")]
        assert sorted(map(tuple, cut.collect()), key=str) == sorted(left, key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def left_of_copy(spark, *texts):
    """The words of the last text that stay when passages of the earlier ones are cut."""
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    cut = passages.without_passages(docs, passages.repeated_passages(docs))
    return cut.where(f"doc_id = {len(texts) - 1}").first()["text"].split()


def test_new_words_between_copied_blocks_stay(spark):
    words = letters(random.Random(5), 220).split()
    source, new = words[:120], words[120:140]
    left = left_of_copy(spark, source, [*words[140:180], *source[:60], *new, *source[60:], *words[180:]])
    assert set(new) <= set(left) and len(set(left) & set(source)) <= 44


def test_passages_in_another_order_are_all_found():
    x, y, z = np.arange(0, 60, 6), np.arange(60, 140, 6), np.arange(140, 200, 6)
    found = passages.passages_of(np.concatenate([x, z - 80, y + 60]), np.concatenate([x, z, y]))
    assert {(a, c) for a, _, c, _, _ in found} >= {(60, 140), (120, 60)}


def test_shortest_passage_is_found_wherever_its_seeds_lie():
    seeds = np.array([passages.WINDOW - 1, 22, passages.MIN_WORDS - passages.SEED_WORDS - passages.WINDOW + 1])
    assert len(list(passages.passages_of(seeds, seeds + 100))) == 1


def test_passage_is_found_though_earlier_texts_hold_its_pieces(spark):
    rng = random.Random(6)
    passage = letters(rng, 90).split()
    pieces = [[*letters(rng, 30).split(), *passage[i : i + 22], *letters(rng, 30).split()] for i in range(0, 90, 18)]
    whole, copy = ([*letters(rng, 30).split(), *p, *letters(rng, 30).split()] for p in (passage, [*passage[:62], "new", *passage[63:]]))
    assert len(set(left_of_copy(spark, *pieces, whole, copy)) & set(passage)) <= 22


def test_edited_passage_is_found_though_earlier_texts_hold_its_pieces(spark):
    """No run of the passage is long enough to lead from the copy to the text that has it whole."""
    rng = random.Random(12)
    passage = letters(rng, 120).split()
    pieces = [[*letters(rng, 30).split(), *passage[i : i + 22], *letters(rng, 30).split()] for i in range(0, 120, 12)]
    rng.shuffle(pieces)
    edited = [word if i % 24 != 20 else "new" for i, word in enumerate(passage)]
    whole, copy = ([*letters(rng, 30).split(), *p, *letters(rng, 30).split()] for p in (passage, edited))
    assert len(set(left_of_copy(spark, *pieces, whole, copy)) & set(passage)) <= 22


def test_only_shared_seeds_are_written(spark, monkeypatch):
    """Most words of a corpus are in one document only; the search keeps nothing of them on disk."""
    rng, rows = random.Random(14), []

    def stored(df, name):
        written = groups.stored(df, name)
        rows.append(written.count())
        return written

    monkeypatch.setattr(passages, "stored", stored)
    docs = spark.createDataFrame([(i, letters(rng, 300)) for i in range(20)], "doc_id long, text string")
    assert passages.repeated_passages(docs).count() == 0 and sum(rows) == 0


def test_uncovered_runs_match_brute_force():
    rng = np.random.default_rng(15)
    for n in (0, 1, 6):
        spans = [(int(a), int(a + size)) for a, size in zip(rng.integers(0, 400, n), rng.integers(30, 120, n))]
        joined = {i for a, b in spans for i in range(a, b + 1)}
        place = np.arange(500)
        exact = [not all(i in joined for i in range(p, p + passages.RUN_WORDS - passages.WINDOW + 2)) for p in place]
        assert passages.uncovered_runs(place, spans).tolist() == exact


def test_seed_triples_match_brute_force():
    rng = np.random.default_rng(13)
    doc, place = np.repeat([3, 5, 9], 40), np.concatenate([np.sort(rng.choice(150, 40)) for _ in range(3)])
    wanted = rng.random(120) < 0.2
    fits = lambda *t: len(set(doc[list(t)])) == 1 and place[t[0]] < place[t[1]] < place[t[2]] and 23 <= place[t[2]] - place[t[0]] <= 43 and wanted[list(t)].any()
    exact = [t for t in itertools.combinations(range(120), 3) if fits(*t)]
    assert sorted(zip(*(i.tolist() for i in passages.seed_triples(doc, place, wanted, 23, 43)))) == exact


def test_thinned_seeds_and_stretches():
    doc, place = np.array([1] * 30 + [2]), np.append(np.arange(30), 3)
    assert np.flatnonzero(passages.thinned(doc, np.ones(31, np.int64), place)).tolist() == [0, 12, 24, 29, 30]
    assert passages.thinned(doc, np.arange(31), place).all() and not len(passages.thinned(doc[:0], doc[:0], doc[:0]))
    inside = passages.inside_stretches(doc, place, np.array([1, 1]), np.array([2, 20]), np.array([9, 26]))
    assert np.flatnonzero(inside).tolist() == [2, 3, 4, 20, 21]


def test_freed_memory_goes_back_after_a_task():
    pinned = []

    def run(batches):
        held = [b"x" * (50_000 + i) for i in range(4000)]
        pinned.append(b"y" * 50_000)
        yield len(held)

    def resident():
        with open("/proc/self/statm") as sizes:
            return int(sizes.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20

    task = groups.tidy(run)(iter([]))
    assert next(task) == 4000
    most = resident()
    assert list(task) == [] and resident() < most - 150


def test_fingerprints_and_close_pairs(spark):
    texts = [letters(random.Random(5), 300)] * 2
    texts += [texts[0].rsplit(" ", 20)[0], letters(random.Random(6), 300)]
    prints = simhash.fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    by_id = {r["doc_id"]: int(r["fingerprint"], 16) for r in prints.collect()}
    bits = lambda a, b: (by_id[a] ^ by_id[b]).bit_count()
    assert bits(0, 1) == 0 and bits(0, 2) < 25 < bits(0, 3)
    pairs = simhash.close_pairs(prints, radius=bits(0, 2)).collect()
    assert [p["bits"] for p in pairs] == [bits(0, 2)]


def test_neighbours_of_copies_and_unsound_vectors(spark):
    rng = np.random.default_rng(7)
    vectors = [v.tolist() for v in rng.normal(size=(300, 16))]
    vectors[1:40] = [vectors[0]] * 39
    rows = list(enumerate(vectors)) + [(1000, None), (1001, [0.0] * 16), (1002, [None] * 16), (1003, [float("nan")] * 16), (None, vectors[5])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 100 = 0").collect()
    matrix, hits = np.array(vectors), 0
    for q in (0, 100, 200):
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        exact = np.sqrt(((matrix - matrix[q]) ** 2).sum(1))
        exact[q] = np.inf
        assert [r["score"] for r in own] == pytest.approx([exact[r["vec_id"]] for r in own], abs=1e-12)
        hits += len({r["vec_id"] for r in own} & set(np.lexsort([np.arange(300), exact])[:10].tolist()))
    assert hits >= 27 and [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 0] == list(range(1, 11))
    few = neighbours.nearest_neighbours(spark.createDataFrame(rows[:4], "vec_id long, embedding array<double>"), "vec_id = 0")
    assert few.count() == 3


def test_models_on_held_out_texts(spark):
    rng = random.Random(8)
    # Made-up labels: shouting is bad text, two made-up words are toxic.
    rows = []
    for i in range(600):
        text, bad, toxic = letters(rng, 40), rng.random() < 0.3, rng.random() < 0.3
        rows.append((i, (text.upper() if bad else text) + (" grumbl snarlok" if toxic else ""), int(not bad), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int, toxic int")
    train, test = docs.where("doc_id < 450"), docs.where("doc_id >= 450")
    scored = quality.score_quality(test, quality.fit_quality(train, label="good")).collect()
    assert np.mean([(r["score"] >= 0.3) == r["good"] for r in scored]) > 0.95
    scored = toxicity.score_toxicity(test, toxicity.fit_toxicity(train, label="toxic")).collect()
    assert np.mean([(r["score"] >= 0.3) == r["toxic"] for r in scored]) > 0.95


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(9)
    terms = [rng.choice(40, rng.integers(1, 12)).astype(np.uint64) + np.uint64(100 * (i % 2)) for i in range(500)]
    index = toxicity.ExampleIndex(terms, np.arange(500) % 2, np.arange(500))
    table = np.zeros((500, len(index.terms)))
    table[index.example, np.repeat(np.arange(len(index.terms)), [index.block_end[b - 1] - index.block_start[a] for a, b in zip(index.first, index.first[1:])])] = index.weight
    for _ in range(50):
        query = np.sort(rng.choice(len(index.terms), 4, replace=False))
        weights = rng.random(4)
        weights /= np.sqrt(weights @ weights)
        exact = table[:, query] @ weights
        found, cosine = index.nearest(query, weights, 15)
        assert cosine == pytest.approx(np.sort(exact)[::-1][: len(cosine)]) and exact[found] == pytest.approx(cosine)


def test_odd_and_empty_tables(spark, odd, none):
    model = quality.fit_quality(none, label="links")
    index = toxicity.fit_toxicity(none, label="links")
    for docs, n in ((odd, odd.count()), (none, 0)):
        assert quality.score_quality(docs, model).count() == n
        assert toxicity.score_toxicity(docs, index).count() == n
        assert near_duplicates.near_duplicates(docs).count() == n
        assert repeated_bytes.without_repeats(docs).count() == n
        assert simhash.fingerprints(docs).count() == n
        assert passages.without_passages(docs, passages.repeated_passages(docs)).count() == n
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(odd).collect()}
    assert classes[8] == 7 and classes[1] == 0 and classes[3] == 3


def test_copied_stretches_are_told_once(spark):
    """Near copies of one text, and a phrase repeated over and over, give about one passage a document."""
    rng = random.Random(21)
    words = letters(rng, 400).split()
    texts = []
    for _ in range(60):
        copy = list(words)
        for place in rng.sample(range(400), 16):
            copy[place] = letters(rng, 1)
        texts.append(" ".join(copy))
    texts += ["left right " * n for n in (300, 290, 280)]
    found = passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    told, covered = collections.Counter(), collections.defaultdict(set)
    for r in found:
        told[r["doc_id"]] += r["end_word"] - r["first_word"]
        covered[r["doc_id"]].update(range(r["first_word"], r["end_word"]))
    assert len(covered) == 61
    assert all(len(words) > 200 for words in covered.values())
    assert told.total() < 1.4 * sum(map(len, covered.values()))


def test_repeated_phrase_keeps_its_outer_seeds():
    text, seed = np.array([0] * 7 + [1]), np.array([5, 5, 5, 6, 5, 5, 5, 5], np.uint64)
    start = np.array([0, 4, 8, 9, 30, 34, 38, 40])
    assert passages.repeats_inside(text, seed, start).tolist() == [False, True, False, False, False, True, False, False]
    assert passages.repeats_inside(text[:0], seed[:0], start[:0]).tolist() == []


def test_needed_runs_cover_all():
    rng = np.random.default_rng(9)
    text, run = rng.integers(0, 3, 400), rng.integers(0, 2, 400).astype(np.uint64)
    start = rng.permutation(2000)[:400]
    needed = passages.needed_runs(text, run, start)
    covered = lambda which: {(t, r, s + i) for t, r, s in zip(text[which], run[which], start[which]) for i in range(passages.RUN_WORDS)}
    assert covered(needed) == covered(np.ones(400, bool)) and needed.sum() < 350
    assert len(passages.needed_runs(text[:0], run[:0], start[:0])) == 0
