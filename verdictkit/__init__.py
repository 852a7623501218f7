"""verdictkit: Spark-native toxic and spam text moderation.

The library scores content events with keyword rules or a trained MLlib
classifier, encodes keyed verdict records, cleans labelled comments and
trains, compares and tunes TF-IDF classifiers, evaluates candidates on
held-out scores and serves the newest verdicts for review.  Every operator
is a plain function over Spark DataFrames (or Columns), so the same code
runs on batch tables and on Structured Streaming inputs.
"""

__version__ = "0.1.0"
