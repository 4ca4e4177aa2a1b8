"""Byte-level BPE: encoding whole texts to token ids and decoding them again."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern of byte-level BPE vocabularies.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space that a cut before every space would divide differently than WORDS does.
WIDE_SPACE = re.compile(r"(?:^| )[^\S ]* [^\S ]*(?: |$)|[\x1c-\x1f]")
POSITIONS = 1 << 40


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encodes and decodes with a vocabulary file of the ``tokenizers`` library.

    ``limit`` bounds the number of words whose ids are remembered.
    """

    def __init__(self, path: str, limit: int = 500_000):
        with open(path, encoding="utf-8") as f:
            described = json.load(f)
        vocabulary, letters = described["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.strings = {i: bytes(letters[c] for c in t) for t, i in vocabulary.items() if t not in self.special}
        self.strings |= {i: t.encode() for t, i in self.special.items()}
        self.of_byte = [0] * 256
        for letter, byte in letters.items():
            self.of_byte[byte] = vocabulary[letter]
        #: (left id, right id) -> (rank, id of the merged symbol)
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
                       for rank, (a, b) in enumerate(described["model"]["merges"])}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.limit, self.known = limit, {}

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word.

        The symbols form a doubly linked list, and a queue holds the possible
        merges, lowest rank first and leftmost first within a rank. A queue
        entry whose pair has changed since is stale and skipped.
        """
        ids = [self.of_byte[b] for b in word]
        n, merges = len(ids), self.merges
        queue = [found[0] * POSITIONS + i for i, pair in enumerate(zip(ids, ids[1:])) if (found := merges.get(pair))]
        if not queue:
            return ids
        heapify(queue)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while queue:
            rank, left = divmod(heappop(queue), POSITIONS)
            right = after[left]
            if right == n or ids[left] < 0:
                continue
            found = merges.get((ids[left], ids[right]))
            if not found or found[0] != rank:
                continue
            ids[left], ids[right] = found[1], -1
            following = after[left] = after[right]
            if following < n:
                before[following] = left
                if found := merges.get((ids[left], ids[following])):
                    heappush(queue, found[0] * POSITIONS + left)
            previous = before[left]
            if previous >= 0 and (found := merges.get((ids[previous], ids[left]))):
                heappush(queue, found[0] * POSITIONS + previous)
        return [i for i in ids if i >= 0]

    def _word(self, word: str) -> bytes:
        if (ids := self.known.get(word)) is None:
            # Cuts at spaces leave words that may hold several matches, such as a letter run and its comma.
            parts = WORDS.findall(word)
            ids = (np.array(self.merge(word.encode()), dtype="<u4").tobytes() if len(parts) < 2
                   else b"".join([self._word(p) for p in parts]))
            if len(self.known) >= self.limit:
                self.known.clear()
            self.known[word] = ids
        return ids

    def _plain(self, text: str) -> bytes:
        if WIDE_SPACE.search(text):
            words = WORDS.findall(text)
        else:
            words = text.replace(" ", "\0 ").split("\0") if "\0" not in text else WORDS.findall(text)
        known = self.known
        return b"".join([known.get(w) or self._word(w) for w in words])

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers; special tokens in the text become their ids."""
        if not self.special_pattern or "<|" not in text:
            return self._plain(text)
        return b"".join(self.special[part].to_bytes(4, "little") if part in self.special else self._plain(part)
                        for part in self.special_pattern.split(text))

    def decode(self, ids: bytes) -> str:
        """The text of token ids: their vocabulary strings joined, special tokens included."""
        strings = self.strings.__getitem__
        return b"".join(map(strings, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """One codec per Python worker, kept between tasks."""
    return BytePairCodec(path)


def _path(vocabulary_file: str | None) -> str:
    return vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_texts(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """``docs`` (with a text column) plus token_ids: array<int>. A null or empty text has no ids."""
    path = _path(vocabulary_file)

    @F.pandas_udf("array<int>")
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(codec(path).encode(t or ""), "<i4") for t in texts])

    return docs.withColumn("token_ids", encoded("text"))


def decode_ids(rows: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """``rows`` (with a token_ids column) plus decoded: string. Null ids decode to an empty text."""
    path = _path(vocabulary_file)

    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        return pd.Series([codec(path).decode(np.asarray(() if i is None else i, dtype="<u4").tobytes()) for i in ids])

    return rows.withColumn("decoded", decoded("token_ids"))


def round_trip_digests(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Encode and decode each text of ``docs`` (doc_id, text) and return checksums of both.

    Columns: doc_id, n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit
    integers) and decoded_sha256. A null text counts as empty; ids may be null
    or repeat; an empty table gives an empty result; other columns are ignored.
    """
    path = _path(vocabulary_file)

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(path)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = own.encode(text or "")
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                             hashlib.sha256(own.decode(ids).encode()).hexdigest()))
            made = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            yield made.assign(doc_id=batch["doc_id"].array)[["doc_id", *made.columns]]

    return (docs.select(F.col("doc_id").cast("string"), "text")
            .mapInPandas(digests, "doc_id string, n_tokens long, ids_sha256 string, decoded_sha256 string")
            .withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)))
