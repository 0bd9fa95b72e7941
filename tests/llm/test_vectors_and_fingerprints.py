"""Fingerprint components, whitening and token alignment against brute force and small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import os
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from classlens.llm import bk_trees, groups, token_alignment, whitening

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
ODD_TEXTS = [None, "", " ", "x", "x", "é日本 \x85a", "word " * 3000, "a" * 5000, "One\x0btwo  three\nFOUR five", "one two three four five", "\x00 <s> <|endoftext|>▁</s>"]


def components(n, linked):
    """The smallest item that each of ``n`` is connected with."""
    label = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_fingerprints_are_majorities_of_shingle_hashes():
    for text in ODD_TEXTS:
        words = [w for w in "".join(c if c not in " \t\n\x0b\x0c\r" else " " for c in (text or "")).split(" ") if w]
        words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
        shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert bk_trees.fingerprint((text or "").encode()) == expected


@pytest.mark.parametrize("nodes", [8192, 7])
def test_fingerprint_components_match_all_pairs(spark, monkeypatch, nodes):
    """Few-bit neighbours, chains of them and plain noise; also with shards that are cut into small parts."""
    monkeypatch.setattr(bk_trees, "TREE_NODES", nodes)
    rng = random.Random(5)
    values = [0, 1 << 63, (1 << 64) - 1]
    for _ in range(220):
        value = rng.choice(values) if rng.random() < 0.7 else rng.getrandbits(64)
        for _ in range(rng.choice([1, 3, 4, 5, 6])):
            value ^= 1 << rng.randrange(64)
        values.append(value)
    values = sorted({v - (v >> 63 << 64) for v in values})
    found = bk_trees.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    expected = components(len(values), lambda i, j: ((values[i] ^ values[j]) & (1 << 64) - 1).bit_count() <= 4)
    assert {r["item"]: r["group"] for r in found} == {v: values[g] for v, g in zip(values, expected) if values[g] != v}


def test_near_duplicate_components_of_odd_texts(spark):
    rows = [(i, t, "old", 1) for i, t in enumerate(ODD_TEXTS)] + [(3, "x", "old", 1), (None, "alone and without an id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id int")
    found = bk_trees.near_duplicate_components(docs).collect()
    marks = [bk_trees.fingerprint((t or "").encode()) for _, t, _, _ in rows]
    ids = [r[0] for r in rows]
    expected = components(len(rows), lambda i, j: (marks[i] ^ marks[j]).bit_count() <= 4)
    smallest = {g: min((ids[i] for i, h in enumerate(expected) if h == g and ids[i] is not None), default=None) for g in expected}
    assert collections.Counter((r["doc_id"], r["fingerprint"], r["component_id"]) for r in found) == collections.Counter(
        (i, f"{m:016x}", smallest[g]) for i, m, g in zip(ids, marks, expected)
    )
    assert bk_trees.near_duplicate_components(docs.where("doc_id < 0")).collect() == []


def test_labels_reach_frequent_and_rare_keys(spark):
    rows = spark.range(5000).selectExpr("id", "if(id % 3 = 0, 7, id) AS k")
    labels = rows.groupBy("k").count().selectExpr("k", "`count` AS copies", "k * 2 AS twice")
    found = groups.joined_evenly(rows, labels, "k").collect()
    assert len(found) == 5000 and all(r["twice"] == 2 * r["k"] for r in found)
    words = groups.joined_evenly(rows.selectExpr("id", "concat('k', k) AS k"), labels.withColumn("k", F.concat(F.lit("k"), "k")), "k").collect()
    assert len(words) == 5000 and all(r["k"] == f"k{r['twice'] // 2}" for r in words)


def test_eigenvectors_of_clustered_values():
    rng = np.random.default_rng(3)
    for values in ([5, 5, 5, 1, 1, 1e-3, 1e-3, 0], [1 + 1e-9 * i for i in range(10)] + [0.5] * 5, [3.0], [0.0, 0.0]):
        turned = np.linalg.qr(rng.normal(size=(len(values),) * 2))[0].astype(np.longdouble)
        turned = turned @ (np.eye(len(values)) * 1.5 - turned.T @ turned / 2)
        matrix = turned @ np.diag(np.array(values, np.longdouble)) @ turned.T
        found, axes = whitening.eigenvectors((matrix + matrix.T) / 2)
        assert np.abs(found - sorted(values, reverse=True)).max() < 1e-15
        assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-14
        assert np.abs(matrix @ axes - axes * found).max() < 1e-15


def test_whitening_matches_exact_sums(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 10)) @ rng.normal(size=(10, 10)) + 50).tolist()
    vectors[7], vectors[8] = vectors[9], vectors[9]
    bad = [None, [1.0] * 9 + [None], [float("nan")] * 10, [float("inf")] * 10]
    rows = [(i, v, 1) for i, v in enumerate(vectors + bad)] + [(3, vectors[3], 1), (1000, [2.5], 1)]
    found = whitening.whitened_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int")).collect()

    sound = [(i, v + [0.0] * (10 - len(v))) for i, v, _ in rows if v not in bad]
    x = np.array([[int(np.floor(1024 * c)) + 100000 for c in v] for _, v in sound], object)
    n, sums = len(x), x.sum(0)
    centred = np.array([[Fraction(int(n * c - s), n) for c, s in zip(row, sums)] for row in x])
    exact = (centred.T @ centred) / n
    values, axes = np.linalg.eigh(exact.astype(float))
    expected = centred.astype(float) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert len(found) == 8 * n
    rows_of = collections.defaultdict(list)
    for r in found:
        rows_of[r["component"]].append(r)
    for component, rows in rows_of.items():
        rows.sort(key=lambda r: r["vec_id"])
        order = sorted(range(n), key=lambda i: sound[i][0])
        want = expected[order, component - 1]
        got = np.array([r["whitened"] for r in rows])
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-9
        assert [int(r["deviation"]) for r in rows] == [int(sum((n * c - s) ** 2 for c, s in zip(x[i], sums))) for i in order]
        assert abs(rows[0]["explained"] - values[-component] / values.sum()) < 1e-12
    assert {r["n"] for r in found} == {n} and max(r["identity_error"] for r in found) < 1e-9


def test_whitening_without_variance(spark):
    kind = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0])] * 3, [(1, [])]):
        assert whitening.whitened_vectors(spark.createDataFrame(rows, kind)).collect() == []
    huge = whitening.whitened_vectors(spark.createDataFrame([(1, [1e300, 1.0]), (2, [0.0, 2.0]), (3, [0.5, 4.0])], "vec_id long, embedding array<double>"))
    assert {r["component"] for r in huge.collect()} == {1}


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_long_texts_are_aligned_in_parts_and_counted_together():
    """The texts of a part take memory at one time; their pairs count for all texts."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = token_alignment.byte_level(files[0]), token_alignment.pieces(files[1])
    texts = [b"some words 12, ", b"", b"other words"]
    whole = token_alignment.aligned_texts(a, b, np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    parts = [token_alignment.aligned_texts(a, b, np.frombuffer(t, np.uint8), np.array([0, len(t)])) for t in texts]
    assert whole.digests == [d for p in parts for d in p.digests] and whole.links.tolist() == [n for p in parts for n in p.links]
    counts = collections.Counter()
    for p in parts:
        counts.update(dict(zip(p.pairs.tolist(), p.holders.tolist())))
    assert counts == dict(zip(whole.pairs.tolist(), whole.holders.tolist()))
    assert whole.pairs[whole.codes].tolist() == [x for p in parts for x in p.pairs[p.codes]]


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_token_alignment_matches_brute_force(spark):
    files = [os.path.join(TOKENIZERS, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model", "byte_bpe_50k.tiktoken")]
    a, b = token_alignment.byte_level(files[0]), token_alignment.pieces(files[1])
    rng = random.Random(8)
    texts = ODD_TEXTS + ["".join(rng.choice(chars) for _ in range(n)) for chars in ("the ", "abé日 '\n", "ing tion, 12") for n in (5, 80, 400)] + ["the thing"] * 3
    aligned, holders = [], collections.Counter()
    for text in texts:
        groups_, links = [], []
        if text:
            sides = [vocabulary.encode(t) for vocabulary, t in ((a, " " + text), (b, text))]
            if all(v.text(ids) == (" " + text).encode() for v, ids in zip((a, b), sides)):
                spans = []
                for vocabulary, ids in zip((a, b), sides):
                    ends = np.cumsum([len(vocabulary.tokens[i]) for i in ids]).tolist()
                    spans.append(list(zip([0, *ends], ends, ids)))
                links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if max(s, t) < min(e, f)]
                cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
                groups_ = ["|".join(",".join(str(i) for s, _, i in side if low <= s < high) for side in spans) for low, high in zip([0, *cuts], cuts)]
                aligned.append((len(sides[0]), len(sides[1]), groups_, links))
                holders.update(set(links))
                continue
        aligned.append((0, 0, [], []))
    most = collections.defaultdict(int)
    for (i, _), n in holders.items():
        most[i] = max(most[i], n)

    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    found = {r["doc_id"]: r for r in token_alignment.align_tokens(docs, *files).collect()}
    assert len(found) == len(texts)
    for i, (n_a, n_b, groups_, links) in enumerate(aligned):
        digest = hashlib.sha256(";".join(groups_).encode()).hexdigest() if groups_ else ""
        counts = [holders[link] for link in links]
        best = sum(n == most[a_id] for n, (a_id, _) in zip(counts, links))
        r = found[i]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["groups_sha256"]) == (n_a, n_b, len(groups_), len(links), digest)
        assert (r["n_best"], r["count_sum"]) == (best, sum(counts))
    assert token_alignment.align_tokens(docs.where("doc_id < 0"), *files).collect() == []
