"""Corpus operators against plain restatements in Python, on whole and odd tables."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from verdictkit.llm import chats, fingerprints, languages, mixing, quality, shards
from verdictkit.llm.wordhash import shingles, word_hashes
from verdictkit.session import saved_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def docs(request, spark, data_root):
    return spark.read.parquet(os.path.join(data_root, request.param, "documents.parquet"))


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def _bytes(text):
    return np.frombuffer(text.encode(), np.uint8)


def _fingerprint(text):
    """One-permutation MinHash with 512 bins, of which empty ones copy the first full bin they try."""
    hashes = [int(h) for h in shingles(word_hashes(_bytes(text), fold_case=True), 5)]
    if not hashes:
        return ""
    bins = {}
    for h in hashes:
        bins[h >> 55] = min(h, bins.get(h >> 55, h))
    probes = fingerprints._probes(0, 512)
    filled = [bins[b] if b in bins else next((bins[p] for p in probes[:, b].tolist() if p in bins), None) for b in range(512)]
    if None in filled:
        return None  # more than the first tries are needed
    low = fingerprints.mix(np.array(filled, np.uint64)).tolist()
    return "".join(f"{h & 15:x}" for h in low)


def test_fingerprints_and_edits(docs, texts):
    ids = sorted(texts)
    found = {r["doc_id"]: r for r in fingerprints.edit_sensitivity(docs).collect()}
    assert sorted(found) == ids
    plain = 0
    for at, i in enumerate(ids):
        text, after = texts[i], texts[ids[(at + 1) % len(ids)]]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        row = found[i]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), sha256(edited.encode()).hexdigest())
        for made, of in ((row["fingerprint"], text), (row["edited_fingerprint"], edited)):
            expected = _fingerprint(of)
            plain += expected is not None
            assert expected is None or made == expected
        assert row["near_next"] == fingerprints.likeness(row["fingerprint"], found[ids[(at + 1) % len(ids)]]["fingerprint"])
    assert plain > len(ids)


def test_fingerprints_of_short_texts(monkeypatch):
    # Made-up texts of one and of four shingles: most bins copy one only after many attempts.
    for text in ("hello", "one two three four five six seven eight"):
        hashes = shingles(word_hashes(_bytes(text), fold_case=True), 5)
        full = {int(h) >> 55: int(h) for h in sorted(hashes, reverse=True)}
        filled, first = dict(full), 0
        while len(filled) < 512:
            for probes in fingerprints._probes(first, 512).tolist():
                filled |= {b: full[p] for b, p in enumerate(probes) if p in full and b not in filled}
            first += 64
        assert fingerprints.bin_minima(hashes).tolist() == [filled[b] for b in range(512)]
    monkeypatch.setattr(fingerprints, "_probes", None)  # further texts need no more probes
    assert len(fingerprints.fingerprint(_bytes("bye"))) == 512


def _counts(text):
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    again = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = Counter(line for line in text.split("\n") if WORD.search(line))
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), sum(lines.values()) - len(lines), len(again)


def test_quality_counts(docs, texts):
    for r in quality.quality_report(docs).collect():
        expected = _counts(texts[r["doc_id"]])
        assert tuple(r[c] for c in quality.COUNTS) == expected
        failed = expected[0] < 20 or 100 * expected[4] > 30 * expected[0]
        assert r["base_failed"] == failed and not (failed and r["kept"])


def test_vote_weights_follow_agreement():
    # Made-up votes of eight rules: all texts good or bad together, but the last rule votes at random.
    patterns = {"2222222" + last: 50 for last in "02"} | {"0000000" + last: 20 for last in "02"}
    found = quality.fit_votes(patterns)
    assert all((found[p] > 0.5) == p.startswith("2") for p in patterns)


def test_shards_take_turns():
    names, slots = ["a", "b", "c"], 13
    orders = {}
    for name in names:
        digest = sha256(name.encode()).digest()
        first, step = int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1
        orders[name] = [(first + i * step) % slots for i in range(slots)]
    expected = {}
    while len(expected) < slots:
        for name in names:
            if len(expected) < slots:
                expected[next(s for s in orders[name] if s not in expected)] = name
    assert shards.fill_slots(names[::-1], slots) == [expected[s] for s in range(slots)]


def test_every_document_has_its_slots_shard(docs, texts):
    table = shards.fill_slots(["x", "y", "z"], 101)
    found = shards.place_on_shards(docs, ["x", "y", "z"], slots=101).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(texts)
    assert all(r["shard"] == table[r["slot"]] for r in found)


def _grams(text):
    words = re.findall(r"[^\W\d_]+", text.lower())
    counts = Counter(c for w in words for c in w)
    for word in words:
        # A word's ends count as a letter; two words in a row share theirs.
        padded = f"\0{word}\0"
        counts.update(padded[i : i + 2] for i in range(len(padded) - 1))
        counts.update(padded[i : i + 3] for i in range(len(padded) - 2))
    return counts


def test_grams_of_words():
    for text in ("Ab, ab cab!", "Größe 数据", "\U00020000\U00020001", "", "12 %"):
        decoded = Counter()
        for gram in languages.letter_grams(_bytes(text)).tolist():
            parts = [gram >> 42 & 0x1FFFFF, gram >> 21 & 0x1FFFFF, gram & 0x1FFFFF]
            while parts and not parts[0]:
                parts = parts[1:]
            decoded["".join(map(chr, parts))] += 1
        expected = Counter()
        for gram, n in _grams(text).items():
            expected[gram.lstrip("\0")] += n
        assert decoded == expected


def test_nearest_profile_by_place(spark):
    # Made-up profiles of three letters each.
    codes = lambda letters: [ord(c) for c in letters]
    profiles = {"one": codes("abc"), "two": codes("cba")}
    df = spark.createDataFrame([("aaabbc",), ("cccbba",), ("\U00020000",), ("12",), (None,)], "text string")
    found = [r[0]["lang_pred"] for r in df.select(languages.predict_language(profiles, F.col("text"))).collect()]
    assert found == ["one", "two", "one", "und", "und"]


def test_held_out_languages_do_not_teach(spark):
    # Made-up texts; the language "xx" occurs in held-out rows only.
    rows = [(i, "alpha beta" if i % 2 else "gamma delta", "aa" if i % 2 else "gg") for i in range(40)]
    rows = [(i, t, "xx" if zlib.crc32(str(i).encode()) % 4 == 2 else lang) for i, t, lang in rows]
    found = languages.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r["doc_id"]: r["held_out"] for r in found} == {i: lang == "xx" for i, _, lang in rows}
    assert all(r["lang_pred"] == ("aa" if r["doc_id"] % 2 else "gg") for r in found)


def test_mix_follows_its_targets(docs, texts):
    sources = {r["doc_id"]: r["source"] for r in docs.select("doc_id", "source").collect()}
    sizes = Counter()
    for i, text in texts.items():
        sizes[sources[i]] += len(WORD.findall(text))
    names = sorted(s for s in sizes if s is not None) + [None] * (None in sizes)
    weights, total = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, 1.5 * sum(sizes.values())
    targets = {}
    while True:
        left, weight = total - sum(targets.values()), sum(weights[s] for s in names if s not in targets)
        over = {s: 2.0 * sizes[s] for s in names if s not in targets and left * weights[s] / weight > 2 * sizes[s]}
        if not over:
            targets |= {s: left * weights[s] / weight for s in names if s not in targets}
            break
        targets |= over
    taken, largest = Counter(), Counter()
    for r in mixing.mix_report(docs).collect():
        source, size = sources[r["doc_id"]], len(WORD.findall(texts[r["doc_id"]]))
        assert (r["size"], r["source_size"]) == (size, sizes[source]) and abs(r["target"] - targets[source]) < 1e-6 * total
        assert r["taken"] in (0, size, 2 * size)
        taken[source] += r["taken"]
        largest[source] = max(largest[source], size)
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in names)


def test_documents_without_words_are_not_taken_more_often(spark):
    rows = [(i, "" if i % 2 else "w", "a") for i in range(50)] + [(100, "w " * 1000, "b")]
    found = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert found.where("source = 'a'").groupBy("doc_id").count().where("count <> 2").count() == 0


def test_rendered_conversation(spark):
    # Made-up turns; numbers are missing, repeated and out of order.
    turns = [(None, "user", "hi"), (1, "user", "there"), (3, "robot", "yes <|end|>"), (4, "system", None), (5, "assistant", "bye")]
    rows = [(7, turn, role, text) for turn, role, text in turns] + [(8, 0, "assistant", "alone")]
    schema = "conv_id long, turn long, role string, text string"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in (1, 5):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            found = sorted(chats.repair_conversations(spark.createDataFrame(rows[::-1], schema)).collect(), key=lambda r: (r["conv_id"], r["turn"] or 0))
            assert [(r["new_role"], r["action"], r["inserted"]) for r in found] == [
                ("user", "keep", 0), ("user", "merge", 0), ("assistant", "relabel", 0), ("user", "relabel", 0), ("assistant", "keep", 0), ("assistant", "keep", 1),
            ]
            assert "".join(r["rendered"] for r in found if r["conv_id"] == 7) == (
                "<|user|>\nhi\nthere<|end|>\n<|assistant|>\nyes < |end|><|end|>\n<|user|>\n<|end|>\n<|assistant|>\nbye<|end|>\n"
            )
            assert found[-1]["rendered"] == "<|user|>\n<|end|>\n<|assistant|>\nalone<|end|>\n"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_pipeline_stages_take_effect(spark, data_root, scratch_dir):
    # Made-up documents: a near copy, a shared passage, symbols instead of words, and plain ones.
    rng = random.Random(3)
    prose = lambda n: " ".join(f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice(['', 'er', 'ing', 'ed'])}" for _ in range(n))
    passage, first = prose(70), prose(120)
    texts = {1: first, 2: first + " again", 3: f"{prose(80)}\n{passage}", 4: f"{passage}\n{prose(90)}", 5: "# $ % " * 40, 6: passage} | {i: prose(100) for i in range(7, 30)}
    rows = [(i, text, "en", "web", len(text)) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved_table(stage(spark, docs, scratch_dir), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(texts) - set(left["quality rules"]) == {5}
    assert set(left["quality rules"]) - set(left["line dedup"]) == {6} and left["line dedup"][4] == texts[4].split("\n")[1]
    assert set(left["line dedup"]) - set(left["near dedup"]) == {2}
    assert set(left["source mixing"]) == set(left["near dedup"])
    pieces = corpus_pipeline.run(spark, scratch_dir)
    assert {r["doc_id"] for r in pieces.collect()} == set(left["near dedup"])
