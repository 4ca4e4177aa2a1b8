"""Token ids of whole texts for tokenizers that never join words across white space."""

from __future__ import annotations

import json
import re

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from ledgerloom.llm.bpe import byte_letters

# What the tokenizer's own split pattern matches in lower-case text.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# White space to str.split() but not to the tokenizer.
SEPARATORS = re.compile("[\x1c-\x1f]")
PLAIN = re.compile("[\x01-\xff]+")
PIECE_END = "</w>"


class PlainWordIds:
    """Ids of many Latin-1 words at once, from the vocabulary of a tokenizer that marks the ends of pieces.

    The mark becomes a zero byte after each piece and a line break follows each
    word, so a plain byte-pair encoder can take all words in one text.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        letters = byte_letters()
        # By rank: the mark joins its letter before anything else merges.
        tokens = [c + PIECE_END for c in letters] + list(letters) + [a + b for a, b in model["merges"]]
        strings = [bytes(letters[c] for c in t.removesuffix(PIECE_END)) + b"\0" * t.endswith(PIECE_END) for t in tokens]
        self.ids, self.word_end = np.array([model["vocab"][t] for t in tokens], dtype="<u4"), strings.index(b"\n")
        self.encoder = tiktoken.Encoding("pieces", pat_str=r"[^\x00\n]+\x00|\n", special_tokens={},
                                         mergeable_ranks={s: rank for rank, s in enumerate(strings)})

    def encode(self, words: list[str]) -> list[bytes]:
        marked = PIECES.sub("\\g<0>\0", "\n".join(words).lower() + "\n")
        ranks = np.array(self.encoder.encode_ordinary(marked))
        ends = 4 * np.flatnonzero(ranks == self.word_end)
        found = self.ids[ranks].tobytes()
        return [found[a:b] for a, b in zip([0, *(ends + 4).tolist()], ends.tolist())]


class WordIds:
    """Encodes texts as ``tokenizers`` does, working out each distinct word once.

    Ids are little-endian unsigned 32-bit integers in ``bytes``, so that a
    text's ids are its words' ids joined. ``limit`` bounds the remembered words.
    """

    def __init__(self, path: str, limit: int = 600_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.fast, self.limit, self.words = PlainWordIds(path), limit, {}

    def _library(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if PLAIN.fullmatch(w) and "<|" not in w]
        if plain:
            self.words.update(zip(plain, self.fast.encode(plain)))
        if len(plain) < len(words):
            rest = [w for w in words if w not in self.words]
            self.words.update(zip(rest, self._library(rest)))

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.words) > self.limit:
            self.words.clear()
        split = [() if SEPARATORS.search(t) else t.split() for t in texts]
        found = [list(map(self.words.get, words)) for words in split]
        gaps = [[k for k, ids in enumerate(f) if ids is None] for f in found]
        if missing := {words[k] for words, ks in zip(split, gaps) for k in ks}:
            self._learn(list(missing))
        for words, ids, ks in zip(split, found, gaps):
            for k in ks:
                ids[k] = self.words[words[k]]
        return [b"".join(ids) if ids or not t else self._library([t])[0] for t, ids in zip(texts, found)]
