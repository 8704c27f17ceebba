"""Periodic runs, near fingerprints and whitening against brute-force versions, on small made-up rows."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from solarfleet.llm import hot_keys, periodic_runs, simhash, whitening

DOCUMENT = "doc_id long, text string, runs int, fingerprint int"


def runs_by_definition(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(words[start + p:start + length] == words[start:start + length - p] for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.fixture(scope="module")
def repetitive():
    """Made-up texts of few different words with stretches that repeat, and odd ones."""
    chance, texts = random.Random(3), [None, "", " \n ", "one", "a " * 5, "a " * 6, "no " * 3000, "x" * 5000]
    for _ in range(400):
        kinds, words = chance.choice([2, 3, 5, 40]), []
        for _ in range(chance.randint(1, 5)):
            unit = [f"w{chance.randrange(kinds)}" for _ in range(chance.randint(1, 7))]
            words += (unit * 7)[:chance.randint(1, 6 * len(unit))]
        texts.append(" ".join(words))
    return texts


def test_runs_equal_their_definition(spark, repetitive):
    rows = [(n, text, 1, 2) for n, text in enumerate(repetitive)]
    found = periodic_runs.with_runs(spark.createDataFrame(rows, DOCUMENT).repartition(3)).cache()
    digests = {r.doc_id: r for r in periodic_runs.run_digests(found).collect()}
    for row in found.collect():
        words = (repetitive[row.doc_id] or "").split()
        runs = runs_by_definition(words)
        gone = {n for start, length, period in runs for n in range(start + period, start + length)}
        collapsed = " ".join(w for n, w in enumerate(words) if n not in gone)
        assert ([tuple(r) for r in row.runs], row.n_words, row.collapsed) == (runs, len(words), collapsed)
        best = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
        digest = digests[row.doc_id]
        assert (digest.n_runs, digest.start, digest.length, digest.period) == (len(runs), *best)
        assert digest.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        assert digest.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert digest.collapsed_sha256 == hashlib.sha256(collapsed.encode()).hexdigest()


def groups_within(prints, bits):
    group = np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints) <= bits
    while True:
        least = np.where(near, group, len(prints)).min(axis=1)
        if (least == group).all():
            return group
        group = least


@pytest.mark.parametrize("small", [1, 16])
def test_trie_walk_connects_what_is_near(small):
    chance = np.random.default_rng(2)
    for _ in range(100):
        prints = chance.integers(0, 1 << 63, 4, dtype=np.uint64)[chance.integers(0, 4, 200)]
        for _ in range(chance.integers(0, 8)):
            prints ^= np.uint64(1) << chance.integers(0, 64, 200).astype(np.uint64)
        prints = np.unique(prints)
        assert (simhash.near_in_trie(prints, 64, small=small) == groups_within(prints, 3)).all()


def test_near_documents_equal_brute_force(spark):
    chance = random.Random(4)
    base = [f"w{chance.randrange(900)}" for _ in range(300)]
    texts = [None, "", "\t", "Two words", "two WORDS", "é " * 2000, " ".join(base).upper(), " ".join(base)]
    for _ in range(60):
        words = list(base)
        for _ in range(chance.randint(0, 3)):
            words[chance.randrange(300)] = "changed"
        texts.append(" ".join(words))
    rows = [(n + 5, text, 1, 2) for n, text in enumerate(texts)] + [(None, texts[-1], 1, 2), (9, texts[4], 1, 2)]
    prints = []
    for _, text, *_ in rows:
        words = (text or "").lower().split()
        shingles = [" ".join(words[n:n + 3]) for n in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = groups_within(np.array(prints, dtype=np.uint64), 3)
    least = {g: min(rows[n][0] for n in np.flatnonzero(group == g) if rows[n][0] is not None) for g in set(group.tolist())}
    want = sorted((row[0] or 0, f"{p:016x}", least[g]) for row, p, g in zip(rows, prints, group.tolist()))
    got = simhash.near_documents(spark.createDataFrame(rows, DOCUMENT).repartition(3)).collect()
    assert sorted((r.doc_id or 0, r.fingerprint, r.component_id) for r in got) == want


def test_large_trie_groups_are_cut_without_losing_links(spark, monkeypatch):
    chance = np.random.default_rng(5)
    prints = np.full(400, 0xABCDEF0123456789, dtype=np.uint64)
    for _ in range(5):
        prints ^= np.uint64(1) << chance.integers(0, 64, 400).astype(np.uint64)
    prints = np.unique(prints)
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    want = groups_within(prints, 3)
    for rows in (1_000_000, 20):
        monkeypatch.setattr(simhash, "GROUP_ROWS", rows)
        place = {int(p): n for n, p in enumerate(prints.view(np.int64))}
        forest = simhash.Forest(len(prints))
        links = np.array([(place[r.a], place[r.b]) for r in simhash.near_links(table).collect()])
        forest.link(links[:, 0], links[:, 1])
        assert (forest.root == want).all()


def test_rows_of_hot_keys_keep_their_facts(spark):
    rows = spark.range(5000).selectExpr("id", "IF(id < 4000, 7, IF(id = 4999, NULL, id)) AS key").cache()
    facts = rows.where("key IS NOT NULL").groupBy("key").count().selectExpr("key", "count AS n", "key * 2 AS twice")
    found = hot_keys.with_facts(rows, facts, "key", "n").collect()
    assert len(found) == 5000 and all(r.twice == (r.key and r.key * 2) for r in found)


def test_whitened_vectors_equal_an_eigenvalue_routine(spark):
    chance = np.random.default_rng(6)
    vectors = (chance.normal(size=(300, 20)) @ chance.normal(size=(20, 20))).round(3)
    vectors[:, 19] = vectors[:, 18]  # one dimension fewer
    vectors[100:200] = vectors[100]
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [1.0]]
    rows = [(n, v, 1) for n, v in enumerate([*vectors.tolist(), *odd])]
    table = whitening.fixed_point(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int").repartition(3), 64)
    found = whitening.whitened_vectors(table, 16).toPandas()
    whole = np.floor(64 * vectors).astype(int)
    different = np.unique(whole, axis=0)
    mean, n = different.mean(axis=0), len(different)
    values, directions = np.linalg.eigh(np.cov(different.T, bias=True))
    values, directions = values[::-1][:16], directions[:, ::-1][:, :16]
    want = (whole - mean) @ directions / np.sqrt(values)
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    assert (found["n"] == n).all() and found["identity_error"].max() < 1e-9 and len(found) == 300 * 16
    exact = ((n * whole - different.sum(axis=0)) ** 2).sum(axis=1)
    assert found.groupby("vec_id")["deviation"].first().tolist() == exact.tolist()
    share = values / np.trace(np.cov(different.T, bias=True))
    assert found.groupby("component")["explained"].first().to_numpy() == pytest.approx(share)


def test_factorisation_keeps_small_eigenvalues():
    """A graded matrix whose eigenvalues span twelve orders of magnitude."""
    turn = np.linalg.qr(np.random.default_rng(7).normal(size=(7, 7)))[0]
    sizes = 10.0 ** -np.arange(7)
    turned = whitening.jacobi(whitening.pivoted_cholesky(turn * sizes**2 @ turn.T))
    assert np.sqrt((turned**2).sum(axis=0))[:5] == pytest.approx(sizes[:5], rel=1e-6)
    assert whitening.jacobi(whitening.pivoted_cholesky(np.zeros((3, 3)))).shape == (3, 0)


def test_empty_and_constant_tables(spark):
    none = spark.createDataFrame([], DOCUMENT)
    assert periodic_runs.run_digests(periodic_runs.with_runs(none)).count() == simhash.near_documents(none).count() == 0
    kind = "vec_id long, embedding array<double>"
    for rows in ([], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whitened_vectors(whitening.fixed_point(spark.createDataFrame(rows, kind))).count() == 0
