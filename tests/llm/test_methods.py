"""Corpus operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from verdictkit.llm import chats, fingerprints, languages, line_runs, mixing, near_duplicates, packing, quality, shards
from verdictkit.llm.tokens import WordTokenizer


@pytest.fixture(scope="module")
def docs(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))


def _pairs(text):
    words = text.translate({c: c + 32 for c in range(65, 91)}).split()
    return {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


def test_near_duplicates_equal_all_pairs(docs):
    rows = docs.select("doc_id", "text").limit(400).collect()
    sets = {r["doc_id"]: _pairs(r["text"]) for r in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    found = near_duplicates.near_duplicates(docs.where(F.col("doc_id").isin(list(sets))), words=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), find(i)) for i in sets}


def test_original_joins_all_its_edited_copies(spark):
    # Made-up texts: each copy has ten other words, so that it is similar enough to the original only.
    rng = random.Random(7)
    original = [f"w{i}" for i in range(200)]
    rows = [(0, " ".join(original))]
    for copy in range(1, 3001):
        places = {2 * i + 1 for i in rng.sample(range(99), 10)}
        rows.append((copy, " ".join(f"x{copy}y{i}" if i in places else w for i, w in enumerate(original))))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=2)
    assert found.where("component_id = 0").count() == 3001


def test_near_duplicates_do_not_depend_on_partitions(spark):
    # Made-up texts: five pairs of near copies.
    texts = [" ".join(f"t{i}w{j}" for j in range(40)) for i in range(5)]
    rows = [(2 * i + more, text + " more" * more) for i, text in enumerate(texts) for more in (0, 1)]
    docs, before = spark.createDataFrame(rows, "doc_id long, text string"), spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in (8, 2000):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            found = near_duplicates.near_duplicates(docs, words=2).select("doc_id", "component_id").collect()
            assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 2 for i in range(10)}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_pair_at_the_threshold_with_unlike_signatures(spark):
    # Made-up texts: eight of ten words in common, and by chance fewer equal MinHash values than usual.
    common = " ".join(f"c1793x{i}" for i in range(8))
    docs = spark.createDataFrame([(1, f"{common} a1793"), (2, f"{common} b1793")], "doc_id long, text string")
    assert near_duplicates.near_duplicates(docs, words=1).where("component_id = 1").count() == 2


def _template_texts(spark, n):
    """Made-up texts that share 60 of 80 words, and a near copy of every tenth."""
    template = " ".join(f"t{i}" for i in range(60))
    texts = [f"{template} " + " ".join(f"n{i}w{j}" for j in range(20)) for i in range(n)]
    return spark.createDataFrame([*enumerate(texts), *((n + i, texts[i] + " more") for i in range(0, n, 10))], "doc_id long, text string")


def test_crowded_regions_keep_links_and_grow_in_proportion(spark, monkeypatch):
    cells, save = {}, near_duplicates.saved_table

    def counted(df, name):
        table = save(df, name)
        if name == "cells":
            cells[n] = table.count()
        return table

    monkeypatch.setattr(near_duplicates, "saved_table", counted)
    for n in (1000, 4000):
        found = near_duplicates.near_duplicates(_template_texts(spark, n), words=2)
        linked = {r["doc_id"]: r["component_id"] for r in found.where("doc_id <> component_id").collect()}
        copies = {n + i: i for i in range(0, n, 10)}
        assert linked.items() <= copies.items() and len(linked) >= 0.99 * len(copies)
    print("rows of cells", cells)
    assert cells[4000] < 5 * cells[1000]


def test_crowded_texts_keep_every_link_at_the_threshold(spark, monkeypatch):
    # Made-up texts that share 88 of 100 words; one more common word links two of them, with a similarity of 89 / 111.
    monkeypatch.setattr(near_duplicates, "CROWD", 8)
    template = " ".join(f"t{j}" for j in range(88))
    rows = [(i, f"{template} p{i // 2} " + " ".join(f"n{i}w{j}" for j in range(11))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, words=1)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {i: i - i % 2 for i in range(300)}
    left = near_duplicates.drop_near_duplicates(docs, words=1)
    assert sorted(r["doc_id"] for r in left.select("doc_id").collect()) == list(range(0, 300, 2))


def test_packing_gives_back_every_token(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    some = docs.limit(200)
    pieces = packing.pack_documents(some, path).collect()
    texts, joined, filled = {r["doc_id"]: r["text"] for r in some.collect()}, {}, {}
    for p in sorted(pieces, key=lambda p: p["start"]):
        assert len(joined.setdefault(p["doc_id"], bytearray())) == 4 * p["start"]
        joined[p["doc_id"]] += p["ids"]
        filled.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(path)
    for i, text in texts.items():
        assert np.frombuffer(bytes(joined[i]), "<u4").tolist() == [*whole.encode(text, add_special_tokens=False).ids, 1]
    for spans in filled.values():
        ends = list(itertools.accumulate(n for _, n in sorted(spans)))
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_words_encode_like_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    whole, by_word = Tokenizer.from_file(path), WordTokenizer(path)
    for text in ["İstanbul ẞ ΑΣ. é, don't a.., 'S. x1, ﬁ Ǆ.", "<|endoftext|>. a", "", " \t", "A.B. C,,"]:
        assert np.frombuffer(by_word.encode(text.encode()), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_languages_on_held_out_documents(docs):
    found = languages.identify_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_quality_agrees_with_labels(spark, docs, data_root):
    labels = spark.read.parquet(os.path.join(data_root, "sf0.01", "labels.parquet")).withColumnRenamed("quality", "label")
    rows = quality.quality_report(docs).join(labels, "doc_id").where("not base_failed")
    wrong = rows.where(F.col("kept").cast("int") != F.col("label"))
    assert wrong.where("label = 1").count() == 0 and wrong.count() <= 0.02 * rows.count()


def test_likeness_estimates_jaccard():
    words = [f"w{i}" for i in range(3000)]
    a, b = " ".join(words[:2000]), " ".join(words[500:2500])
    marks = [fingerprints.fingerprint(np.frombuffer(t.encode(), np.uint8)) for t in (a, b, a)]
    assert marks[0] == marks[2] and abs(fingerprints.likeness(*marks[:2]) - 0.6) < 0.1


def test_line_runs_keep_the_first_copy(spark):
    # Made-up documents.
    rows = [(1, "a b\nc d\ne f\nx"), (2, "q\na b\nc d\ne f\ny"), (3, "c d\ne f"), (6, "z z\n" * 4 + "z z")]
    found = line_runs.drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string"), min_words=4)
    assert dict(found.select("doc_id", "text").collect()) == {1: "a b\nc d\ne f\nx", 2: "q\ny", 3: "", 6: "z z"}


def test_line_runs_are_the_longest(spark):
    # Made-up documents; only the second holds all lines of the third.
    a, b, c = (" ".join([w] * n) for w, n in (("a", 20), ("b", 20), ("c", 15)))
    rows = [(1, f"{a}\n{b}"), (2, f"{a}\n{b}\n{c}"), (3, f"{a}\n{b}\n{c}")]
    found = line_runs.drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string"))
    assert dict(found.select("doc_id", "text").collect()) == {1: rows[0][1], 2: rows[1][1], 3: ""}


def test_line_runs_equal_all_pairs(spark):
    rng = random.Random(8)
    lines = {i: [rng.choice("ab") for _ in range(rng.randint(1, 14))] for i in range(12)}
    places = [(i, at) for i in lines for at in range(len(lines[i]))]
    shared = lambda p, q: len(list(itertools.takewhile(lambda two: two[0] == two[1], zip(lines[p[0]][p[1] :], lines[q[0]][q[1] :], strict=False))))
    expected, reach = set(), {}
    for k, (doc, at) in enumerate(places):
        length = max((shared((doc, at), q) for q in places[:k]), default=0)
        if length and at + length > reach.get(doc, 0):
            source = next(q for q in places if shared((doc, at), q) >= length)
            expected.add((doc, at, length, *source))
            reach[doc] = at + length
    docs = spark.createDataFrame([(i, "\n".join(x)) for i, x in lines.items()], "doc_id long, text string")
    found = line_runs.repeated_runs(docs, "doc_id", "text").select("doc", "pos", "length", "first.doc", "first.pos").collect()
    assert {tuple(r) for r in found} == expected


def test_mix_comes_near_its_targets(docs):
    found = mixing.mix_report(docs)
    assert found.where("taken > 2 * size").count() == 0
    sums = found.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.max("size").alias("largest"))
    assert sums.where("abs(taken - target) > largest").count() == 0
    assert mixing.fill_targets({"a": 10, "b": 100, "c": 50}, {"a": 3, "b": 1, "c": 2}, 240, 2) == {"a": 20, "b": 120, "c": 100}


def test_shards_are_even_and_stable():
    names = [f"s{i}" for i in range(20)]
    before, after = shards.fill_slots(names, 10_007), shards.fill_slots(names[:-1], 10_007)
    counts = [before.count(n) for n in names]
    assert max(counts) - min(counts) <= 1
    assert sum(a != b for a, b in zip(before, after, strict=True)) < 0.15 * 10_007


def test_role_repair_is_cheapest():
    rng = random.Random(5)

    def cost(roles, new):
        return sum(chats._step_cost(r, b, a)[0] for r, b, a in zip(roles, [3, *new], new, strict=False))

    for _ in range(200):
        roles = [rng.choice([-1, 0, 1, 1, 2, 2]) for _ in range(rng.randint(1, 6))]
        least = min(cost(roles, new) for new in itertools.product(range(3), repeat=len(roles)))
        assert cost(roles, chats.repair(roles)) == least


def test_long_conversation_over_many_tasks(spark):
    # Made-up turns of one very long and some short conversations.
    rng = random.Random(6)
    rows = [(c, i, rng.choice(["user", "assistant", "system"]), "t") for c, n in ((1, 50), (2, 3000), (3, 5)) for i in range(n)]
    found = chats.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    for conv in (1, 2, 3):
        turns = sorted((r for r in found if r["conv_id"] == conv), key=lambda r: r["turn"])
        codes, new = ([chats.ROLES.index(r[c]) for r in turns] for c in ("role", "new_role"))
        costs = [sum(chats._step_cost(r, b, a)[0] for r, b, a in zip(codes, [3, *s], s, strict=False)) for s in (new, chats.repair(codes))]
        assert costs[0] == costs[1]
