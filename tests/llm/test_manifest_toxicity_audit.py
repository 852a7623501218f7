"""Merkle manifest, toxicity scores and filter audit against plain restatements in Python."""

from __future__ import annotations

import itertools
import os
import re
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from verdictkit.llm import filter_audit, manifest, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row, text):
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _climb(nodes):
    """The top of a tree, and for each leaf the siblings left and right of it on each level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = i // 8 * 8
            paths[leaf].append((nodes[run:i], nodes[i + 1 : run + 8]))
            at[leaf] = i // 8
        nodes = [_hash(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def _expected_proofs(rows):
    lower = {c: c + 32 for c in range(65, 91)}
    trees = {}
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        trees.setdefault(row["lang"], []).append(row)
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    inner = {name: _climb([_leaf(r, r["text"]) for r in trees[name]]) for name in names}
    root, outer = _climb([inner[name][0] for name in names])
    found = {}
    for name, upper in zip(names, outer, strict=True):
        for row, path in zip(trees[name], inner[name][1], strict=True):
            tampered = zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0 and row["text"] is not None
            leaf = _leaf(row, row["text"])
            node = _leaf(row, row["text"].translate(lower)) if tampered else leaf
            for left, right in path + upper:
                node = _hash(*left, node, *right)
            proof = _hash(*(n for left, right in path + upper for n in left + right))
            found[row["doc_id"]] = (leaf, inner[name][0], root, proof, node, node == root)
    return found


@pytest.mark.parametrize("sizes", [(1,), (8, 1), (9, 64, 65), (1300, 513, 7, 1, 2, 3, 4, 5, 6, 8)])
def test_proofs_equal_plain_trees(spark, sizes):
    # Made-up documents; the first group has no name.
    names = [None, "", "Z", "a", "de", "é", "中", "😀", "zz", "en"]
    rows = []
    for name, size in zip(names, sizes, strict=False):
        for i in range(size):
            text = [None, "", "no capitals", f"Capitals É {i}"][i % 4]
            rows.append({"doc_id": len(rows) * 7 - 20, "text": text, "lang": name, "source": [None, "s", ""][i % 3], "n_chars": [None, i][i % 2]})
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = manifest.tamper_report(docs).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == _expected_proofs(rows)


def test_version_copies_only_ancestors(spark):
    leaves = [(i, "g", _hash(str(i)), _hash("new") if i == 9 else None) for i in range(100)]
    found = {r["id"]: r for r in manifest.manifest_versions(spark.createDataFrame(leaves, "id long, group string, leaf string, changed string")).collect()}
    assert found[8]["version"][-1] == found[8]["root"] != found[9]["version"][-1]
    # A neighbour's siblings are the shared nodes; only the first level differs from those of the changed leaf.
    assert found[8]["siblings"][2:] == found[9]["siblings"][2:] and len(found[9]["version"]) == 4


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    rows = toxicity.score_toxicity(docs, labels).where("held_out").join(labels, "doc_id").collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    toxic, clean = ([r for r in rows if r["toxic"] == label] for label in (1, 0))
    assert sum(r["predicted"] for r in toxic) >= 0.75 * len(toxic) and sum(r["predicted"] for r in clean) <= 0.01 * len(clean)


def test_toxicity_odd_labels(spark):
    # Made-up texts and labels.
    rows = [(i, "you are vile" if i % 2 else "a calm day", None, None, None) for i in range(400)] + [(400, None, None, None, None), (401, "", None, None, None)]
    docs = spark.createDataFrame([*rows, (None, "vile", None, None, None)], SCHEMA).repartition(3)
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(5, None), (None, 1), (7, 3), (999, 1)], "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert len(found) == 403 and all(found[i]["predicted"] == i % 2 for i in range(400))
    assert found[None]["predicted"] == 1 and found[None]["held_out"] is False
    assert 0 <= found[400]["score"] == found[401]["score"] < 1
    unlabelled = toxicity.score_toxicity(docs, labels.limit(0)).collect()
    assert {(r["score"], r["predicted"]) for r in unlabelled} == {(0.0, 0)}


def _expected_audit(rows, marks):
    first, fails = {}, []
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails.append((row["lang"] or "", marks.get(row["doc_id"], (0, 0)), {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "D": bool(re.search(r"[#$%&*|]", text)),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "E": first.setdefault(text, row["doc_id"]) < row["doc_id"],
        }))
    out, shares = {}, {}
    for part in {f[0] for f in fails}:
        inside = [f for f in fails if f[0] == part]
        for order in itertools.permutations("ABCDE"):
            left = inside
            for step, name in enumerate(order, 1):
                gone = [f for f in left if f[2][name]]
                left = [f for f in left if not f[2][name]]
                shares[part, name] = shares.get((part, name), 0) + len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f[2][name] for f in inside) - len(gone), sum([k for k in f[2] if f[2][k]] == [name] for f in inside),
                    sum(f[1][0] == 1 for f in gone), sum(f[1][1] == 1 for f in gone),
                ]
    return {key: (*counts, shares[key[0], key[1][key[2] - 1]]) for key, counts in out.items()}


def test_audit_equals_filtering_in_every_order(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    # Made-up rows besides: nulls, an empty text, and copies in other languages.
    odd = [(10**6 + i, text, lang, None, None) for i, (text, lang) in enumerate([(None, None), ("", "en"), ("A b", ""), ("A b", "xx"), ("word " * 300, "xx")])]
    docs = docs.select("doc_id", "text", "lang", "source", "n_chars").unionByName(spark.createDataFrame(odd, SCHEMA))
    marks = {r["doc_id"]: (r["quality"], r["toxic"]) for r in labels.collect()}
    found = filter_audit.audit_documents(docs, labels).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == _expected_audit([r.asDict() for r in docs.collect()], marks)
    assert len(found) == 600 * len({r["part"] for r in found})


def test_survivors_of_every_subset():
    import numpy as np

    cells = np.random.default_rng(3).integers(0, 50, (32, 3))
    for active, left in enumerate(filter_audit.survivors(cells)):
        assert left.tolist() == sum(cells[m] for m in range(32) if not m & active).tolist()


@pytest.mark.parametrize("run", [
    manifest.tamper_report,
    lambda docs: toxicity.score_toxicity(docs, docs.select("doc_id", F.lit(1).alias("toxic"))),
    lambda docs: filter_audit.audit_documents(docs, docs.select("doc_id", F.lit(1).alias("toxic"), F.lit(1).alias("quality"))),
])
def test_empty_repeated_and_clashing(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0
    # Made-up rows that repeat, with extra columns named like the operators' own.
    long = "lorem ipsum dolor " * 30_000
    rows = [(1, "x", "en", "s", 1), (1, "x", "en", "s", 1), (1, "y", "en", "s", 1), (None, None, None, None, None), (2, long, "la", "s", 9)]
    extra = {c: F.lit("7") for c in ("id", "tree", "place", "leaf", "top", "part", "mask", "of", "label", "slots", "score", "rows", "good")}
    docs = spark.createDataFrame(rows, SCHEMA)
    plain, clashing = (sorted(map(str, run(d).collect())) for d in (docs, docs.withColumns(extra)))
    assert plain == clashing and len(plain) in (5, 3 * 600)
