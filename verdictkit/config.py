"""Constants shared by the moderation operators.

These are the values that define the moderation contract: the keyword rule,
scorer version stamps, the served decision threshold, topic names and the
label flags of the labelled comment set.  Operators take them as keyword
arguments defaulting to these values.
"""

# Keywords of the rule scorer, matched as case-insensitive substrings.
RULE_KEYWORDS = ("free money", "click here", "http", "idiot", "stupid")

# Version stamps written into verdict records by the two scorers.
RULE_MODEL_VERSION = "rules_v0"
TUNED_MODEL_VERSION = "gbt_tuned_v1"

# Served decision threshold on the class-1 probability (inclusive).
DECISION_THRESHOLD = 0.30

# Topic names of the content log and the verdict log.
RAW_TOPIC = "content.raw"
VERDICT_TOPIC = "content.classified"

# Label flags of the labelled comment set, in schema order.
FLAG_COLUMNS = ("toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate")

# Fields of a content event, in order.
EVENT_FIELDS = ("event_id", "created_at", "content_id", "text")

# Field order of an encoded rule verdict and of an encoded model verdict.
RULE_VERDICT_FIELDS = (
    "event_id", "created_at", "content_id", "text",
    "prediction", "model_version", "processed_at", "latency_ms",
)
MODEL_VERDICT_FIELDS = (
    "event_id", "created_at", "content_id", "text",
    "prediction", "decision", "prob_toxic", "model_version", "processed_at", "latency_ms",
)

# Seed of every repeatable sample, split and tree learner.
SEED = 42

# Salts of the keyed hash that drives sampling and splitting; distinct salts
# keep a sample from landing wholly in one side of a split.
SAMPLE_SALT = "sample"
SPLIT_SALT = "split"
VALID_SALT = "valid"

# Feed limits: the number of newest records a reader may ask for.
FEED_DEFAULT_N = 20
FEED_MAX_N = 500
