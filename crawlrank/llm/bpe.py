"""Byte-pair encoding and decoding of documents with a public tokenizer file.

A word is held as its parts and, beside them, the rank of each adjacent pair.
The lowest rank is looked for again and again; its boundary is deleted and the
ranks on either side are looked up anew. Words are short, so scanning a small
contiguous array beats keeping a heap; only very long words use one.

The file is a ``tokenizers`` JSON of a BPE model with word ends, lower-casing
and byte-level symbols. It is read on the driver and sent to the tasks.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cached_property

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_RANK = 1 << 60

#: Words longer than this many bytes keep their pairs in a heap.
SHORT_WORD = 200

#: Encoded words that a task remembers before it starts over.
REMEMBERED = 250_000

#: Rows whose ids or texts a task holds as Python objects at once.
ROWS_AT_ONCE = 200


def byte_symbols() -> list[str]:
    """A printable character for each byte: itself where printable, else the next from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Codec:
    """Encodes texts to ids and ids back to text as the tokenizer file says."""

    def __init__(self, definition: str):
        self.definition = definition

    def __reduce__(self):
        return Codec, (self.definition,)

    @cached_property
    def _parsed(self) -> dict:
        return json.loads(self.definition)

    @cached_property
    def tokens(self) -> list[str]:
        """The string of each id."""
        vocab = {i: t for t, i in self._parsed["model"]["vocab"].items()}
        vocab |= {t["id"]: t["content"] for t in self._parsed["added_tokens"]}
        return [vocab.get(i, "") for i in range(max(vocab) + 1)]

    @cached_property
    def _special(self) -> dict[str, int]:
        return {t["content"]: t["id"] for t in self._parsed["added_tokens"]}

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        longest_first = sorted(self._special, key=len, reverse=True)
        return re.compile("(" + "|".join(map(re.escape, longest_first)) + ")")

    @cached_property
    def _pieces(self) -> regex.Pattern:
        split = self._parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        return regex.compile(split.replace(r"\s", r"\p{White_Space}"))

    @cached_property
    def _merges(self) -> dict[tuple[int, int], int]:
        """Rank of each pair of ids."""
        vocab = self._parsed["model"]["vocab"]
        return {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(self._parsed["model"]["merges"])}

    @cached_property
    def _merged(self) -> list[int]:
        """The id that the pair of each rank becomes."""
        vocab = self._parsed["model"]["vocab"]
        return [vocab[a + b] for a, b in self._parsed["model"]["merges"]]

    @cached_property
    def _symbols(self) -> tuple[list[int], list[int]]:
        """Ids of the 256 bytes inside a word and at its end."""
        vocab, end = self._parsed["model"]["vocab"], self._parsed["model"]["end_of_word_suffix"]
        symbols = byte_symbols()
        return [vocab[s] for s in symbols], [vocab[s + end] for s in symbols]

    @cached_property
    def _known(self) -> dict[str, list[int]]:
        return {}

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word."""
        inner, last = self._symbols
        parts = [inner[b] for b in word[:-1]] + [last[word[-1]]]
        if len(parts) > SHORT_WORD:
            return self._merge_long(parts)
        rank_of, merged = self._merges.get, self._merged
        ranks = [rank_of(pair, NO_RANK) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < NO_RANK:
            i = ranks.index(least)
            parts[i : i + 2] = [merged[least]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((parts[i - 1], parts[i]), NO_RANK)
            if i < len(ranks):
                ranks[i] = rank_of((parts[i], parts[i + 1]), NO_RANK)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges with a heap of pairs and links between the parts left."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        rank_of = self._merges.get
        heap = [(r, i, *pair) for i, pair in enumerate(zip(parts, parts[1:])) if (r := rank_of(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if j >= len(parts) or parts[i] != left or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = self._merged[rank], -1, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(parts) and (r := rank_of((parts[a], parts[b]))) is not None:
                    heapq.heappush(heap, (r, a, parts[a], parts[b]))
        return [p for p in parts if p >= 0]

    def _encode_run(self, run: str) -> list[int]:
        """Ids of text without white space."""
        return [i for piece in self._pieces.findall(run) for i in self.merge(piece.encode())]

    def _encode_plain(self, text: str) -> list[int]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # one character at a time, no final sigma
        text = text.lower()
        if regex.search("[\x1c-\x1f]", text):  # white space to str.split() only
            return self._encode_run(text)
        ids: list[int] = []
        known = self._known
        for run in text.split():
            found = known.get(run)
            if found is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                found = self._encode_run(run)
                if len(run) <= SHORT_WORD:
                    known[run] = found
            ids += found
        return ids

    def encode(self, text: str | None) -> list[int]:
        """Ids of a text; null is empty. Strings of special tokens become their ids."""
        if not text:
            return []
        ids: list[int] = []
        for part in self._special_pattern.split(text) if self._special else [text]:
            if part in self._special:
                ids.append(self._special[part])
            elif part:
                ids += self._encode_plain(part)
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """Token strings joined by spaces, special ones included: the file names no decoder."""
        tokens = self.tokens
        return " ".join([tokens[i] for i in ids])


def read_codec(path: str) -> Codec:
    """The codec of a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        return Codec(file.read())


def _slices(batches: Iterable[pd.Series]) -> Iterator[pd.Series]:
    """The same rows, few at a time, so that a batch's results need not fit in memory together."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.iloc[start : start + ROWS_AT_ONCE]


def encode_documents(documents: DataFrame, codec: Codec) -> DataFrame:
    """``documents`` with ``token_ids``, the ids of each row's ``text``.

    Null and empty texts have no ids. All rows and columns stay; an input column
    ``token_ids`` is replaced.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(codec)

    @F.pandas_udf("array<int>")
    def token_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in _slices(batches):
            yield texts.map(encoder.value.encode, na_action=None)

    return documents.withColumn("token_ids", token_ids(F.col("text").cast("string")))


def decode_documents(encoded: DataFrame, codec: Codec) -> DataFrame:
    """``encoded`` with ``decoded``, the text of each row's ``token_ids``; null ids give empty text."""
    decoder = encoded.sparkSession.sparkContext.broadcast(codec)

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in _slices(batches):
            yield rows.map(lambda ids: "" if ids is None else decoder.value.decode(ids.tolist()), na_action=None)

    return encoded.withColumn("decoded", decoded("token_ids"))


def token_digests(encoded: DataFrame) -> DataFrame:
    """Token count and digests of ids and decoded text per document."""
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
