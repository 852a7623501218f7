"""Secret spans against Python's regular expressions and a direct computation of entropy."""

from __future__ import annotations

import math
import os
import random
import re
import string
import time
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from verdictkit.llm import secrets

KNOWN = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24),
]


def _known(text):
    found = [(m.start(), k, m.end()) for k, (_, pattern, fits) in enumerate(KNOWN) for m in re.finditer(pattern, text) if fits(m)]
    return [f"{KNOWN[k][0]}:{start}:{end}" for start, k, end in sorted(found)]


# Made-up texts; none of the credentials is real.
TEXTS = [
    None, "", "token=abc password: 'hunter22' x", "😀 secret = abcdef, secret=abcdefg", "AKIA" + "A1" * 8 + " AKIA" + "B" * 15, "0f" * 12 + "g" + "0f" * 11,
    "API_KEY:token=secret=" + "ab12" * 6, "passwordPASSWORD=x.y-z_1/", "\n".join(f"k{i} token={i:06d}" for i in range(700)),
]


def _check(docs):
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    found = secrets.secret_report(docs).collect()
    assert len(found) == len(texts)
    for row in found:
        known = _known(texts[row["doc_id"]])
        counts = Counter(s.split(":")[0] for s in known)
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == tuple(counts[k] for k, _, _ in KNOWN)
        assert row["base_sha256"] == sha256(",".join(known).encode()).hexdigest()
        assert [s for s in row["spans"].split(",") if s and not s.startswith("entropy")] == known


def test_known_forms_equal_python(spark):
    _check(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_known_forms_in_documents(spark, data_root, scale):
    _check(spark.read.parquet(os.path.join(data_root, scale, "documents.parquet")))


def test_entropy_of_the_most_random_window(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(string.ascii_letters[: rng.randint(1, 52)], k=rng.randint(1, 60))) for _ in range(60)]

    def entropy(part):
        return -sum(n / len(part) * math.log2(n / len(part)) for n in Counter(part).values())

    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", secrets.window_entropy(F.col("text"))).collect()
    for text, found in rows:
        most = max((entropy(text[i : i + 20]) for i in range(len(text) - 19)), default=0)
        assert math.isclose(found, most, abs_tol=1e-9)


def test_classes_of_random_strings(spark):
    # Made-up strings and whether they are random.
    cases = {
        "qL7vR2xT9mK4wZ8pB3nY": True, "qLvRxTmKwZpBnYcHsJdG": True, "getUserAccountSettingsPage": False, "internationalisation": False,
        "123e4567-e89b-12d3-a456-426614174000": False, "1234123412341234123412": False, "docs/some-long-path/of/words": False, "9f8e7d6c5b4a39281706": True,
    }
    rows = spark.createDataFrame([(t,) for t in cases], "text string").select("text", secrets.is_random(F.col("text"))).collect()
    assert dict(rows) == cases


def test_many_matches_take_seconds(spark):
    text = "token=abcdef12 " * 20_000  # made up
    start = time.monotonic()
    (row,) = secrets.secret_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert row["n_assign"] == 20_000 and row["spans"].endswith(f"assign:{15 * 19_999}:{15 * 19_999 + 14}")
    assert time.monotonic() - start < 30
