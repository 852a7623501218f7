"""Jobs over the labelled comments (``labelled_comments``): CSV round trip,
flag cleaning, labels, rejects, keyed sampling and splits, text features.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; SQL constants
restate the result in DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictkit.config import FLAG_COLUMNS, RULE_KEYWORDS
from verdictkit.functions import keyword_rule
from verdictkit.functions.stopwords import ENGLISH_STOP_WORDS
from verdictkit.operators import features as ft
from verdictkit.operators import labels as lb
from verdictkit.operators import metrics as mt
from verdictkit.operators import monitoring as mon
from verdictkit.operators import rule_words as rw
from verdictkit.plans.common import duck_rule, load
from verdictkit.session import work_dir
from verdictkit.sources import csv as csvio


def _comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "labelled_comments")


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, comment_text, label)`` of every cleaned labelled comment."""
    return lb.binary_labels(_comments(spark, data_dir))


def split_examples(spark: SparkSession, data_dir: str, fraction: float = 1.0) -> DataFrame:
    """Examples, optionally sampled, with their train/test ``split``."""
    return lb.train_test_split(lb.sample_fraction(examples(spark, data_dir), fraction))


def train_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered tokens of the training split."""
    train = split_examples(spark, data_dir).where(F.col("split") == "train")
    return ft.filtered_terms(train)


# DuckDB fragments: a usable flag as an int, the keyed hash, the label.
def _duck_flag(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS INTEGER) END"


def _duck_u(salt: str) -> str:
    return (
        f"CAST(('0x' || substr(md5('{salt}:42:' || coalesce(id, '')), 1, 8)) AS BIGINT)"
        " / 4294967296.0"
    )


_FLAGS = ", ".join(f"{_duck_flag(f)} AS {f}" for f in FLAG_COLUMNS)
_ANY_ONE = " OR ".join(f"{f} = 1" for f in FLAG_COLUMNS)
_NOT_NULL = " AND ".join(f"{f} IS NOT NULL" for f in FLAG_COLUMNS)

CLEAN_CTE = f"""
typed AS (SELECT id, comment_text, {_FLAGS} FROM labelled_comments WHERE comment_text IS NOT NULL),
clean AS (SELECT * FROM typed WHERE {_NOT_NULL}),
labelled AS (
  SELECT id, comment_text, CASE WHEN {_ANY_ONE} THEN 1.0 ELSE 0.0 END AS label FROM clean
),
split AS (
  SELECT *, CASE WHEN {_duck_u('split')} < 0.8 THEN 'train' ELSE 'test' END AS split FROM labelled
)"""


def csv_multiline_scan(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the labelled comments as headed CSV and read them back as strings."""
    path = folder or work_dir(spark, "labelled_csv")
    csvio.write_labelled_csv(_comments(spark, data_dir), path)
    return csvio.read_labelled_csv(spark, path)


CSV_MULTILINE_SCAN_SQL = """
SELECT id, comment_text, toxic, severe_toxic, obscene, threat, insult, identity_hate
FROM labelled_comments
"""


def label_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text and integer flags of the usable labelled comments."""
    return lb.clean_labels(_comments(spark, data_dir))


LABEL_CLEAN_SQL = f"""
WITH {CLEAN_CTE}
SELECT comment_text, {', '.join(FLAG_COLUMNS)} FROM clean
"""


def label_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One binary toxicity label per cleaned comment."""
    return examples(spark, data_dir)


LABEL_BINARY_SQL = f"""
WITH {CLEAN_CTE}
SELECT id, comment_text, label FROM labelled
"""


def label_rejects(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Rows that cleaning drops, with the first reason, written as a quarantine table."""
    rejects = lb.label_rejects(_comments(spark, data_dir))
    path = output or work_dir(spark, "label_rejects")
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_FIRST_BAD = " ".join(
    f"WHEN {_duck_flag(f)} IS NULL THEN 'bad_{f}'" for f in FLAG_COLUMNS
)
_FIRST_BAD_VALUE = " ".join(f"WHEN {_duck_flag(f)} IS NULL THEN {f}" for f in FLAG_COLUMNS)

LABEL_REJECTS_SQL = f"""
SELECT id, reason, bad_value FROM (
  SELECT id,
         CASE WHEN comment_text IS NULL THEN 'null_text' {_FIRST_BAD} END AS reason,
         CASE WHEN comment_text IS NULL THEN NULL {_FIRST_BAD_VALUE} END AS bad_value
  FROM labelled_comments
) WHERE reason IS NOT NULL
"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned comments per binary label."""
    return lb.class_balance(examples(spark, data_dir))


CLASS_BALANCE_SQL = f"""
WITH {CLEAN_CTE}
SELECT label, count(*) AS count FROM labelled GROUP BY label ORDER BY label
"""


def flag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned comments per combination of the six flags."""
    return lb.flag_cooccurrence(lb.clean_labels(_comments(spark, data_dir)))


_PATTERN = " || ".join(f"CASE WHEN {f} = 1 THEN '1' ELSE '0' END" for f in FLAG_COLUMNS)

FLAG_COOCCURRENCE_SQL = f"""
WITH {CLEAN_CTE}
SELECT pattern, count(*) AS comments, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT {_PATTERN} AS pattern FROM clean) GROUP BY pattern
"""


def sample_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.2) -> DataFrame:
    """Repeatable 20% Bernoulli sample of the labelled examples."""
    return lb.sample_fraction(examples(spark, data_dir), fraction)


SAMPLE_FRACTION_SQL = f"""
WITH {CLEAN_CTE}
SELECT id, comment_text, label FROM labelled WHERE {_duck_u('sample')} < 0.2
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 80/20 train/test split of the labelled examples."""
    return split_examples(spark, data_dir)


TRAIN_TEST_SPLIT_SQL = f"""
WITH {CLEAN_CTE}
SELECT id, comment_text, label, split FROM split
"""


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 80/20 split of the training rows into inner-train and validation."""
    train = split_examples(spark, data_dir).where(F.col("split") == "train").drop("split")
    return lb.validation_split(train)


VALIDATION_SPLIT_SQL = f"""
WITH {CLEAN_CTE}
SELECT id, comment_text, label,
       CASE WHEN {_duck_u('valid')} < 0.8 THEN 'inner_train' ELSE 'validation' END AS part
FROM split WHERE split = 'train'
"""


def keyword_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule keyword: precision, recall and sole hits on the labelled comments."""
    return mon.keyword_label_quality(examples(spark, data_dir))


def _duck_hit(k: str) -> str:
    return f"CASE WHEN contains(lower(comment_text), '{k}') THEN 1 ELSE 0 END"


KEYWORD_LABEL_QUALITY_SQL = f"""
WITH {CLEAN_CTE},
kw(pos, keyword) AS (VALUES {', '.join(f"({i}, '{k}')" for i, k in enumerate(RULE_KEYWORDS))}),
marked AS (
  SELECT id, comment_text, label, {' + '.join(_duck_hit(k) for k in RULE_KEYWORDS)} AS n_hits
  FROM labelled
),
hits AS (
  SELECT kw.pos, m.label, m.n_hits
  FROM marked m JOIN kw ON contains(lower(m.comment_text), kw.keyword)
),
tot AS (SELECT count(*) FILTER (WHERE label = 1) AS toxic_total FROM labelled),
per AS (
  SELECT kw.pos, kw.keyword,
         count(h.pos) AS comments,
         count(h.pos) FILTER (WHERE h.label = 1) AS toxic,
         count(h.pos) FILTER (WHERE h.n_hits = 1) AS sole_comments,
         count(h.pos) FILTER (WHERE h.n_hits = 1 AND h.label = 1) AS sole_toxic
  FROM kw LEFT JOIN hits h ON h.pos = kw.pos
  GROUP BY kw.pos, kw.keyword
)
SELECT keyword, comments, toxic,
       CASE WHEN comments > 0 THEN toxic / comments ELSE 0.0 END AS precision,
       CASE WHEN toxic_total > 0 THEN toxic / toxic_total ELSE 0.0 END AS recall,
       sole_comments, sole_toxic
FROM per, tot
"""


def extend_keyword_rules(spark: SparkSession, data_dir: str, min_hits: int = 5, min_precision: float = 0.8) -> DataFrame:
    """Words to add to the keyword rule, best first, with what each would catch."""
    return rw.extend_rule(examples(spark, data_dir), min_hits=min_hits, min_precision=min_precision)


def rule_confusion_on_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword rule evaluated as a classifier against the binary labels."""
    scored = examples(spark, data_dir).select(
        F.lit("rules").alias("model"), keyword_rule("comment_text").alias("prediction"), "label",
    )
    return mt.with_rates(mt.confusion_counts(scored)).select(
        "tn", "fp", "fn", "tp", "precision", "recall", "f1", "accuracy",
    )


RULE_CONFUSION_ON_LABELS_SQL = f"""
WITH {CLEAN_CTE},
c AS (
  SELECT count(*) FILTER (WHERE p = 0 AND label = 0) AS tn,
         count(*) FILTER (WHERE p = 1 AND label = 0) AS fp,
         count(*) FILTER (WHERE p = 0 AND label = 1) AS fn,
         count(*) FILTER (WHERE p = 1 AND label = 1) AS tp
  FROM (SELECT {duck_rule('comment_text')} AS p, label FROM labelled)
),
r AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
            CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
  FROM c
)
SELECT tn, fp, fn, tp, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
            ELSE 0.0 END AS f1,
       CASE WHEN tn + fp + fn + tp > 0 THEN (tp + tn) / (tn + fp + fn + tp) ELSE 0.0 END AS accuracy
FROM r
"""


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of every labelled example."""
    return ft.tokenize(examples(spark, data_dir)).select("id", "tokens")


def _duck_tokens(text: str) -> str:
    return f"list_filter(regexp_split_to_array(lower({text}), '[^A-Za-z0-9_]+'), lambda x: x <> '')"


TOKENIZE_SQL = f"""
WITH {CLEAN_CTE}
SELECT id, {_duck_tokens('comment_text')} AS tokens FROM labelled
"""


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every labelled example without English stop words."""
    return ft.filtered_terms(examples(spark, data_dir)).select("id", "filtered")


_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"


def duck_filtered(text: str) -> str:
    """DuckDB: the tokens of a text column without English stop words."""
    return f"list_filter({_duck_tokens(text)}, lambda x: NOT list_contains({_STOP_LIST}, lower(x)))"


REMOVE_STOP_WORDS_SQL = f"""
WITH {CLEAN_CTE}
SELECT id, {duck_filtered('comment_text')} AS filtered FROM labelled
"""

TRAIN_TERMS_CTE = f"""
docs AS (SELECT row_number() OVER () AS doc, id, label, {duck_filtered('comment_text')} AS filtered FROM split
         WHERE split = 'train'),
occ AS (SELECT doc, id, unnest(filtered) AS term FROM docs),
stats AS (SELECT term, count(DISTINCT doc) AS doc_freq, count(*) AS total_count FROM occ GROUP BY term),
vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY total_count DESC, term) AS INTEGER) AS rank,
         doc_freq, total_count
  FROM stats WHERE doc_freq >= 5 ORDER BY total_count DESC, term LIMIT 100000
),
n AS (SELECT count(*) AS n FROM docs),
idf AS (SELECT term, doc_freq, ln((n.n + 1.0) / (doc_freq + 1.0)) AS idf FROM vocab, n),
counts AS (SELECT id, term, count(*) AS count FROM occ WHERE term IN (SELECT term FROM vocab)
           GROUP BY id, term)"""


def vocabulary(spark: SparkSession, data_dir: str, min_docs: int = 5, size: int = 100_000) -> DataFrame:
    """The term vocabulary of the training comments."""
    return ft.vocabulary(train_docs(spark, data_dir), min_docs, size)


VOCABULARY_SQL = f"""
WITH {CLEAN_CTE}, {TRAIN_TERMS_CTE}
SELECT term, rank, doc_freq, total_count FROM vocab
"""


def _train_vocab(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    docs = train_docs(spark, data_dir)
    return docs, ft.vocabulary(docs)


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary term counts per training comment id."""
    docs, vocab = _train_vocab(spark, data_dir)
    return ft.term_counts(docs, vocab)


TERM_COUNTS_SQL = f"""
WITH {CLEAN_CTE}, {TRAIN_TERMS_CTE}
SELECT id, term, count FROM counts
"""


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse document frequency of each vocabulary term over the training comments."""
    docs, vocab = _train_vocab(spark, data_dir)
    return ft.idf_weights(vocab, docs.count())


IDF_WEIGHTS_SQL = f"""
WITH {CLEAN_CTE}, {TRAIN_TERMS_CTE}
SELECT term, doc_freq, idf FROM idf
"""


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weight of each vocabulary term in each training comment."""
    docs, vocab = _train_vocab(spark, data_dir)
    return ft.tfidf(ft.term_counts(docs, vocab), ft.idf_weights(vocab, docs.count()))


TFIDF_SQL = f"""
WITH {CLEAN_CTE}, {TRAIN_TERMS_CTE}
SELECT counts.id, counts.term, counts.count * idf.idf AS weight
FROM counts JOIN idf USING (term)
"""


def corpus_term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-term document counts over all cleaned comments, split by label."""
    return ft.corpus_term_stats(ft.filtered_terms(examples(spark, data_dir)))


CORPUS_TERM_STATS_SQL = f"""
WITH {CLEAN_CTE},
docs AS (SELECT row_number() OVER () AS doc, label, {duck_filtered('comment_text')} AS filtered FROM labelled),
occ AS (SELECT doc, label, unnest(filtered) AS term FROM docs)
SELECT term, count(DISTINCT doc) AS documents,
       count(DISTINCT doc) FILTER (WHERE label = 1.0) AS toxic_documents,
       count(*) AS total_count
FROM occ GROUP BY term
"""
