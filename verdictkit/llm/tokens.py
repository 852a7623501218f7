"""Token ids of whole texts by a public tokenizer file, with a word cache."""

from __future__ import annotations

import json
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdictkit.llm.wordhash import utf8_rows

_CACHED = 1_500_000  # words a worker remembers
_loaded: dict[str, WordTokenizer] = {}


class WordTokenizer(dict):
    """Ids of words, encoded when first asked for; ids are little-endian 32-bit bytes.

    For ``tokenizers`` files of the byte-level BPE kind that lower-case text,
    drop white space and keep runs of letters apart from other characters.  For
    these the ids of a text are those of its words, one after another, and most
    words of a corpus have been seen before.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, models, pre_tokenizers

        super().__init__()
        self._whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        # The same model without a cache of its own, which would only take time here.
        self._pieces = models.BPE(model["vocab"], merges, cache_capacity=0, end_of_word_suffix=model["end_of_word_suffix"])
        self._letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: bytes) -> bytes:
        ids = self[word] = self._encode(word)
        return ids

    def _encode(self, word: bytes) -> bytes:
        """The ids of one word; a trailing stop or comma after a letter is a word of its own."""
        text = word.decode("utf-8", "replace")
        if text[-1] in ".," and text[-2:-1].isalpha():
            return self[word[:-1]] + self[word[-1:]]
        if text.isascii() and text.isalpha():
            if not text.islower():
                return self[word.lower()]
            piece = text
        else:
            lowered = "".join(map(str.lower, text))
            if not (lowered.isalpha() and len(lowered) == len(text) and unicodedata.is_normalized("NFC", text)):
                return array("I", self._whole.encode(text, add_special_tokens=False).ids).tobytes()
            piece = self._letters.pre_tokenize_str(lowered)[0][0]
        return array("I", [token.id for token in self._pieces.tokenize(piece)]).tobytes()

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text."""
        if len(self) > _CACHED:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, read once in each worker."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]


def token_ids(text: Column, path: str, end_id: int) -> Column:
    """The ids of a text column and one end id, as bytes; a null text is empty."""
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf(T.BinaryType())
    def encoded(texts: pa.Array) -> pa.Array:
        made = tokenizer(path)
        return pa.array([made.encode(body.tobytes()) + end for body in utf8_rows(texts)], pa.binary())

    return encoded(text)
