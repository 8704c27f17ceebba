"""Corpus operators against brute-force versions, round trips and held-out labels, on small made-up rows."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from solarfleet.llm import (byte_bpe, chat_format, components, decontamination, jaccard_join, line_alignment, phrase_parsing,
                            suffix_trees, toxicity, url_lists, vector_tree)

DOCUMENT = "doc_id long, text string, size int, at int"
SPACE = r"[^\x20\x09-\x0D]+"


def sentence(chance, words):
    return " ".join("".join(chance.choices("abdeiklmnoprstu", k=chance.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, repeats within a text, and odd ones."""
    chance = random.Random(5)
    base, passage = sentence(chance, 160), sentence(chance, 80)
    near = base.split()
    near[70] = "changed"
    found = [None, "", " \n\t ", "one", base, base, " ".join(near), "Überall " + base.upper(), "ab " * 400,
             "x" * 1500, f"{sentence(chance, 30)} {passage} {sentence(chance, 30)}", f"{passage} {passage}",
             f"{sentence(chance, 90)}\n{passage}\r\n", sentence(chance, 3000), " né à " * 60]
    return [*found, *(sentence(chance, 60) for _ in range(10))]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """With extra columns whose names operators also use."""
    return spark.createDataFrame([(n, text, 1, 2) for n, text in enumerate(texts)], DOCUMENT).repartition(3)


@pytest.fixture(scope="module")
def unclear(spark, texts):
    """The same texts, some of them under a null id or under one that another text has too."""
    ids = {10: None, 11: None, 12: 13, 4: 5, 8: None}
    return spark.createDataFrame([(ids.get(n, n), text, 1, 2) for n, text in enumerate(texts)], DOCUMENT).repartition(3), ids


def test_repeated_passages_equal_brute_force(documents, unclear, texts):
    words = [re.findall(SPACE, text or "") for text in texts]
    seen = Counter(tuple(w[n:n + 35]) for w in words for n in range(len(w) - 34))
    want = []
    for number, own in enumerate(words):
        gone = {n + k for n in range(len(own) - 34) if seen[tuple(own[n:n + 35])] > 1 for k in range(35)}
        want.append((number, len(own), len(gone), " ".join(w for n, w in enumerate(own) if n not in gone)))
    table, ids = unclear
    for rows, names in ((documents, {}), (table, ids)):
        got = [tuple(r) for r in suffix_trees.without_repeats(rows).collect()]
        assert sorted(got, key=str) == sorted([(names.get(n, n), *rest) for n, *rest in want], key=str)
    digests = {tuple(r) for r in suffix_trees.kept_digests(suffix_trees.without_repeats(documents)).collect()}
    assert digests == {(*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in want}


def test_repeated_bytes_equal_brute_force(documents, unclear, texts):
    data = [(text or "").encode() for text in texts]
    seen = Counter(x[n:n + 400] for x in data for n in range(len(x) - 399))
    want = []
    for number, own in enumerate(data):
        gone = np.zeros(len(own) + 1, dtype=bool)
        for n in range(len(own) - 399):
            if seen[own[n:n + 400]] > 1:
                gone[n:n + 400] = True
        kept = bytes(b for b, g in zip(own, gone) if not g)
        want.append((number, len(own), len(own) - len(kept), int((gone[1:] & ~gone[:-1]).sum() + gone[0]), hashlib.sha256(kept).hexdigest()))
    table, ids = unclear
    for rows, names in ((documents, {}), (table, ids)):
        got = [tuple(r) for r in phrase_parsing.kept_digests(phrase_parsing.without_repeats(rows)).collect()]
        assert sorted(got, key=str) == sorted([(names.get(n, n), *rest) for n, *rest in want], key=str)


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_similar_documents_equal_brute_force(documents, texts, size, percent):
    lower = str.maketrans({chr(n): chr(n + 32) for n in range(65, 91)})
    sets = []
    for text in texts:
        w = re.findall(SPACE, (text or "").translate(lower))
        sets.append({tuple(w[n:n + size]) for n in range(max(len(w) - size + 1, 1))} if w else set())
    group = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if one and other and 100 * len(one & other) >= percent * len(one | other):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(documents, size, percent).collect()}
    assert got == {n: (len(x), group[n]) for n, x in enumerate(sets)}


def test_shared_lines_go_from_the_later_document(spark):
    chance = random.Random(1)
    a, b, c, own = (sentence(chance, 30) for _ in range(4))
    rows = [(1, f"{a}\n\n{b}\n{c}", 0, 0), (2, f"{own}\n{b}\n{c}", 0, 0), (3, f"{c}\n{own} more", 0, 0), (4, "short\n" + a[:20], 0, 0), (5, None, 0, 0), (6, "", 0, 0)]
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in line_alignment.without_shared_lines(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert got == {1: (rows[0][1], 3, 0), 2: (own, 3, 2), 3: (f"{own} more", 2, 1), 4: (rows[3][1], 2, 0), 5: (None, 0, 0), 6: ("", 0, 0)}


def test_every_block_of_an_earlier_document_goes(spark):
    """Few lines in many orders: first holders differ from line to line, and blocks change places."""
    chance = random.Random(8)
    lines = [sentence(chance, words) for words in (1, 2, 4, 5, 8, 9, 12, 30, 30, 40)]
    texts = [[chance.choice(lines) if chance.random() < 0.8 else sentence(chance, 6) for _ in range(chance.randint(1, 14))] for _ in range(60)]
    rows = [(n, "\n".join(own), 0, 0) for n, own in enumerate(texts)]
    got = {r.doc_id: r.removed for r in line_alignment.shared_blocks(spark.createDataFrame(rows, DOCUMENT).repartition(3)).collect()}
    seen = set()
    for number, own in enumerate(texts):
        spans = [(a, b) for a in range(len(own)) for b in range(a + 1, len(own) + 1) if sum(map(len, own[a:b])) >= 100]
        gone = {n for a, b in spans if tuple(own[a:b]) in seen for n in range(a, b)}
        assert got.get(number, []) == sorted(gone)
        seen |= {tuple(own[a:b]) for a, b in spans}


def test_patience_diff_anchors_on_rare_lines():
    assert line_alignment.patience_pairs([1, 9, 2, 9, 3], [9, 1, 2, 9, 9, 3]) == [(0, 1), (2, 2), (3, 4), (4, 5)]
    assert line_alignment.patience_pairs([], [1]) == []


def test_gaps_without_rare_lines_are_aligned():
    assert line_alignment.patience_pairs([1, 5, 2, 5, 3], [7, 5, 8]) in ([(1, 1)], [(3, 1)])
    chance = random.Random(9)
    for _ in range(200):
        left, right = ([chance.randrange(4) for _ in range(chance.randrange(20))] for _ in range(2))
        lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for a, x in enumerate(left):
            for b, y in enumerate(right):
                lengths[a + 1][b + 1] = lengths[a][b] + 1 if x == y else max(lengths[a][b + 1], lengths[a + 1][b])
        pairs = line_alignment.longest_common(left, right)
        assert len(pairs) == lengths[-1][-1] and all(left[a] == right[b] for a, b in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))


def test_leaks_are_found_and_verified(spark):
    chance = random.Random(2)
    items = [(n, f"{sentence(chance, 25)}? {sentence(chance, 8)}.") for n in range(30)] + [(30, None), (31, ""), (32, f"{sentence(chance, 150)}.")]
    question = items[3][1].split("?")[0]
    rows = [(1, f"{sentence(chance, 200)} {items[3][1].upper()} {sentence(chance, 90)}", 0, 0), (2, sentence(chance, 300), 0, 0),
            (3, f"{question}? {sentence(chance, 8)}.", 0, 0), (4, None, 0, 0), (5, items[32][1], 0, 0)]
    found = decontamination.find_leaks(spark.createDataFrame(rows, DOCUMENT), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 3), (5, 32)}


def test_index_search_equals_scoring_every_item():
    chance = random.Random(3)
    items = [(n, " ".join(f"w{int(chance.random() ** 3 * 60)}" for _ in range(20))) for n in range(80)]
    hashes = [set(decontamination._words(pa.array([text]))[1].tolist()) for _, text in items]
    index = decontamination.Index(items, Counter(h for row in hashes for h in row), len(items), 20.0)
    for _ in range(20):
        words = chance.sample(range(len(index.words)), 15)
        scores = Counter()
        for word in words:
            for item, impact in index.postings[word]:
                scores[item] += impact
        for least in (0.2, 0.5):
            want = {item: score for item, score in scores.items() if score >= least}
            assert dict(index.search(words, least)) == pytest.approx(want)


def test_chats_read_back_and_layouts(spark):
    turns = [("user", "\\b </turn> <turn>assistant\n"), ("assistant", "\\l\\n</turn>\n"), ("odd\nrole", ""), ("assistant", "é𝄞")]  # made up
    rows = spark.createDataFrame([(1, n, role, text) for n, (role, text) in enumerate(turns)] + [(2, None, None, None)], "conv_id long, turn long, role string, text string")
    chats = {r.conv_id: r for r in chat_format.formatted_chats(chat_format.records_from_rows(rows)).collect()}
    assert chat_format.read_chat(chats[1].formatted) == turns and chat_format.read_chat(chats[2].formatted) == [("", "")]
    assert [chat_format.unescaped(chats[1].formatted[s.start:s.end]) for s in chats[1].loss_spans] == [turns[1][1], turns[3][1]]
    records = spark.createDataFrame([('{"prompt": "q", "completion": "a"}',), ('{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}',),
                                     ('{"unknown": 1}',)], "j string").select(F.parse_json("j").alias("record"))
    read = [r.turns and [tuple(t) for t in r.turns] for r in chat_format.with_turns(records).collect()]
    assert read == [[("user", "q"), ("assistant", "a")]] * 2 + [None]


def test_token_ids_equal_the_public_tokenizer(documents, texts):
    import tiktoken
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    public = tiktoken.Encoding("public", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = byte_bpe.BytePairCodec(ranks)
    table = documents.withColumnRenamed("at", "words")  # a name that must survive
    for row in codec.encode(table).withColumn("decoded", codec.decoded(F.col("ids"))).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == public.encode_ordinary(text) and bytes(row.decoded) == text.encode() and (row.size, row.words) == (1, 2)
    chance = random.Random(3)
    words = ["".join(chance.choices(letters, k=chance.randint(1, 300))) for letters in ["aehinorst", "an", "aaaab", "0123456789", "éß漢字かな"] * 100]
    for word in words:
        assert byte_bpe.joined_in_order(word.encode(), ranks) == public.encode_ordinary(word)
    for row in codec.encode(documents.sparkSession.createDataFrame([(w,) for w in words], "text string")).collect():
        assert row.ids == public.encode_ordinary(row.text)


def test_short_words_are_joined_by_their_pieces(spark):
    import tiktoken
    single = {bytes([byte]): byte for byte in range(256)}
    trained = single | {b"ab": 256, b"bc": 257, b"aba": 258, b"abab": 259, b"  ": 260}
    late = single | {b"abc": 256, b"ab": 257, b"ca": 258}  # made up: only a later join makes the first one possible
    chance = random.Random(7)
    words = ["".join(chance.choices("abc", k=chance.randint(1, 26))) for _ in range(300)] + ["a" * 20, "ab" * 10, "ab" * 11, "  " * 12, "é"]
    table = spark.createDataFrame([(word,) for word in words], "text string")
    for ranks, by_pieces in ((trained, True), (late, False)):
        codec = byte_bpe.BytePairCodec(ranks)
        assert byte_bpe.joins_by_rank(ranks) == by_pieces
        public = tiktoken.Encoding("public", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        assert all(row.ids == public.encode_ordinary(row.text) for row in codec.encode(table).collect())
    found = byte_bpe.BytePairCodec(trained).unfolded([b"xaba", b"", b"q"]).to_pylist()
    assert [len(word) for word in found] == [1 + 4 + 2, 1, 2]  # a mark, single bytes, "ab" and "aba"


def test_texts_split_alike_in_stretches():
    split, chance = regex.compile(byte_bpe.SPLIT_PATTERN), random.Random(4)
    for _ in range(20_000):
        text = "".join(chance.choices(" \n\t'sta1!é\u3000\x1c\xa0", k=chance.randint(0, 12)))
        assert split.findall(text) == [word for part in byte_bpe.STRETCHES.findall(text) for word in split.findall(part)]


def test_word_numbers_start_anew():
    known = byte_bpe.WordIds()
    code = byte_bpe._SHIFT
    for first, words in [(0, [[5, 6], [7]]), (2, [[8, 9, 10]]), (0, [[1, 2]])]:
        known.add(first, pa.array(words, pa.list_(pa.int32())))
        number = np.array([3, code + first, 4], np.int32)
        assert known.ids([number, number[:0], number[:1]]).to_pylist() == [[3, *words[0], 4], [], [3]]


def test_neighbours_are_the_nearest(spark):
    chance = np.random.default_rng(4)
    vectors = chance.normal(size=(600, 8)).astype("float32").round(3)
    vectors[100:140] = vectors[100]
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)] + [(900, None), (920, [0.0] * 8), (940, [float("nan")] * 8), (960, [1.0]), (980, [None] * 8)]
    found = vector_tree.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 20 = 0").collect()
    exact, hits = vectors.astype(float) @ vectors.astype(float).T, 0
    for query in range(0, 600, 20):
        order = sorted((n for n in range(600) if n != query), key=lambda n: (-round(exact[query, n], 9), n))[:20]
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 21))
        hits += len({r.vec_id for r in mine} & set(order))
        assert all(r.score == pytest.approx(exact[query, r.vec_id], abs=1e-12) for r in mine)
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
        if query in (100, 120):  # forty equal vectors: the smallest ids come first
            assert [r.vec_id for r in mine] == order
    assert hits >= 0.9 * 600 and {r.query_id for r in found} == set(range(0, 600, 20))


def test_isolated_vectors_get_all_their_neighbours(spark):
    """Most vectors are copies, whose neighbours all lie in one leaf; the others point away from them."""
    isolated = np.random.default_rng(11).normal(size=(80, 8)).round(3)
    isolated[:, :3] = -1
    vectors = np.concatenate([np.repeat(np.eye(3, 8) * 4, 1000, axis=0), isolated])
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = Counter(r.query_id for r in vector_tree.nearest_neighbours(table, "vec_id >= 3000").collect())
    assert found == {n: 20 for n in range(3000, 3080)}


def test_queries_and_vectors_of_a_leaf_are_split(spark, monkeypatch):
    monkeypatch.setattr(vector_tree, "BLOCK_ROWS", 100)
    monkeypatch.setattr(vector_tree, "QUERY_ROWS", 50)
    vectors = spark.range(400).selectExpr("id AS vec_id", "array(1D) AS vector", "id % 2 AS leaf")
    queries = spark.range(300).selectExpr("id AS query_id", "array(1D) AS query", "0D AS least", "0L AS leaf")
    asked, members = vector_tree.dealt(queries, vectors)
    group = ["leaf", "part", "share"]
    assert max(r["count"] for r in asked.groupBy(group).count().collect()) < 100
    pairs = asked.join(members, group).select("query_id", "vec_id")
    assert pairs.count() == pairs.distinct().count() == 300 * 200


def test_large_texts_come_in_bounded_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    codec = byte_bpe.BytePairCodec({bytes([byte]): byte for byte in range(256)} | {b"  ": 256, b"    ": 257})
    texts = spark.range(0, 60, 1, 1).select("id", F.expr("repeat(' ', 300000)").alias("text"))
    found = [row.size for row in codec.encode(texts).select("id", "text").mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 60 * 300_000 and max(found) < 2 * byte_bpe.BATCH_BYTES


def test_shingle_counts_take_a_byte_each(documents):
    counts = jaccard_join.shingle_counts(documents, 3)
    assert counts.nbytes == jaccard_join.COUNTERS and counts.max() > counts.min() == 0


def test_common_shingles_stay_apart_from_rare_ones():
    levels = jaccard_join.commonness(np.array([0, 1, 2, 3, 10, 100, 110, 10**6, 2 * 10**6, 10**12]))
    assert (np.diff(levels.astype(int)) > 0).all() and levels[-1] == 255


@pytest.mark.parametrize("links, steps", [
    ([], 0),
    ([(1, 4), (4, 1), (5, 1), (7, 7), (3, 2)], 0),
    ([(n, n + 1) for n in range(1, 9)] + [(20, 12), (20, 11), (30, 20)], None),
])
def test_components_take_no_step_once_all_links_lead_to_the_smallest(spark, monkeypatch, links, steps):
    tables = []
    monkeypatch.setattr(components, "written", lambda rows, name, write=components.written: tables.append(name) or write(rows, name))
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    least = {end: end for link in links if link[0] != link[1] for end in link}
    for _ in least:
        for a, b in links:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    assert sorted(map(tuple, found)) == sorted(least.items())
    assert steps is None or len(tables) == 1 + steps


def test_toxicity_learns_without_a_second_copy_of_its_features(monkeypatch):
    monkeypatch.setattr(toxicity, "LANDMARKS", 200)
    chance = np.random.default_rng(5)
    words = sorted({bytes(chance.integers(1, 27, 8).astype(np.uint8)) for _ in range(60_000)})
    examples = pd.DataFrame({"word": words, "toxic_texts": chance.integers(1, 9, len(words)), "clean_texts": chance.integers(1, 9, len(words))})
    tracemalloc.start()
    try:
        toxicity._fit_words(examples, 3_000, 5_000)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 2.5 * 4 * 201 * len(words)


def test_toxicity_learns_from_features_on_disk(monkeypatch):
    monkeypatch.setattr(toxicity, "LANDMARKS", 200)
    chance = np.random.default_rng(6)
    words = sorted({bytes(chance.integers(1, 27, 8).astype(np.uint8)) for _ in range(60_000)})  # made up for this test
    examples = pd.DataFrame({"word": words, "toxic_texts": chance.integers(1, 9, len(words)), "clean_texts": chance.integers(1, 9, len(words))})
    tracemalloc.start()
    try:
        model = toxicity._fit_words(examples, 3_000, 5_000)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.isfinite(model.weights).all() and model.weights.any() and peak < 0.9 * 4 * 201 * len(words)


def test_toxicity_on_held_out_texts(spark):
    """Made-up texts: the toxic ones hold one of a few made-up insults, some with inserted characters."""
    chance, rows, labels = random.Random(6), [], []
    for n in range(900):
        words, toxic = sentence(chance, 40).split(), n % 3 == 0
        if toxic:
            words[chance.randrange(40)] = chance.choice(["grobwix", "zunkfaz", "GROBWIX!", "zunk-faz", "g r o b w i x"])
        rows.append((n, " ".join(words), 0, 0))
        labels.append((n, int(toxic)))
    rows += [(1000, None, 0, 0), (1001, "", 0, 0)]
    table, known = spark.createDataFrame(rows, DOCUMENT), spark.createDataFrame(labels, "doc_id long, toxic int")
    got = toxicity.score_documents(table, known).collect()
    judged = [(r.predicted, r.doc_id % 3 == 0) for r in got if r.held_out and r.doc_id < 900]
    assert np.mean([bool(p) == t for p, t in judged]) > 0.95 and len(got) == 902
    assert all(0 <= r.score <= 1 for r in got) and not any(r.predicted for r in got if r.doc_id >= 1000)
    assert toxicity.score_documents(table, known.limit(0)).where("predicted = 1").count() == 0


def test_urls_match_the_lists_of_their_day(spark):
    entries = spark.createDataFrame([("spam", "bad.example", "2024-02-01", True), ("spam", "bad.example", "2024-03-01", False), ("adult", "x.example/a", "2024-01-01", True), ("all", "example", "2024-01-01", True)],
                                    "list string, pattern string, day string, listed boolean").withColumn("day", F.to_date("day"))
    captures = spark.createDataFrame([(1, "http://www.BAD.example/p", "2024-01-31"), (2, "http://www.bad.example/p", "2024-02-01"), (3, "http://bad.example", "2024-03-01"),
                                      (4, "https://x.example/a/b", "2024-05-01"), (5, "https://x.example/b", "2024-05-01"), (6, None, None),
                                      (1, "http://www.BAD.example/p", "2024-02-02"), (None, "http://bad.example/q", "2024-02-02"), (7, "http://other.example", "2024-06-01")], "page_id long, url string, t string")
    got = url_lists.lists_at_fetch(captures.withColumn("fetched_at", F.to_timestamp("t")), entries)
    assert sorted((r.page_id or 0, str(r.fetched_at)[:10], r.lists) for r in got.collect()) == [
        (0, "2024-02-02", ["spam"]), (1, "2024-01-31", []), (1, "2024-02-02", ["spam"]), (2, "2024-02-01", ["spam"]), (3, "2024-03-01", []),
        (4, "2024-05-01", ["adult"]), (5, "2024-05-01", []), (6, "None", []), (7, "2024-06-01", [])]
    assert url_lists.lists_at_fetch(captures.limit(0).withColumn("fetched_at", F.to_timestamp("t")), entries).count() == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENT)
    for result in (suffix_trees.without_repeats(none), phrase_parsing.without_repeats(none), jaccard_join.similar_documents(none, 3, 90),
                   line_alignment.without_shared_lines(none), toxicity.score_documents(none, spark.createDataFrame([], "doc_id long, toxic int")),
                   decontamination.find_leaks(none, spark.createDataFrame([], "item_id long, text string")),
                   vector_tree.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true")):
        assert result.count() == 0


def test_large_meetings_of_sets_are_split_without_losing_links(spark, monkeypatch):
    """A chain of near copies, each with a few more changes, beside texts that share rare shingles only."""
    chance = random.Random(12)
    words, other = sentence(chance, 300).split(), sentence(chance, 40)
    rows = []
    for n in range(120):
        words[n * 2] = f"new{n}"
        rows.append((n, " ".join(words), 0, 0))
        rows.append((n + 500, f"{sentence(chance, 60)} {other} {sentence(chance, 60)}", 0, 0))
    rows += [(119, "another text under a known id", 0, 0), (900, "another text under a known id", 0, 0), (None, "another text under a known id", 0, 0)]
    table = spark.createDataFrame(rows, DOCUMENT).repartition(3)
    for sets, shingles in ((4_096, 250_000), (10, 3_000)):
        monkeypatch.setattr(jaccard_join, "BLOCK_SETS", sets)
        monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", shingles)
        got = Counter(r.component_id for r in jaccard_join.similar_documents(table, 3, 90).collect())
        assert got[0] == 123 and len(got) == 121
