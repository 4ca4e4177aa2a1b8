"""Grouping spelling variants of a corpus's words.

Words that are one edit apart have almost the same letters: one letter group
has one more, another one less, or both. A trie arranges words by how often
each letter group occurs in them, group after group, and a depth-first search
with a budget of one surplus and one deficit finds all candidates of a word,
whose spelling is then compared. Large subtrees of the trie are split until each fits a
task; the same search tells which subtrees a word has to be looked up in.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import saved

WORD = "[A-Za-zÀ-ÿ]+"
GROUPS = 32   # letter groups: code points that agree in their low five bits, such as a and A
# The place of each group in the trie: letters that vary most from word to word come first, so that few levels divide well.
ORDER = np.argsort([*(ord(c) % GROUPS for c in "eianrtoslucdmpghbvfkywzxjq"), 0, 27, 28, 29, 30, 31])
HEAD = 5      # the groups are counted in the whole word, then in its first five letters alone
LEVELS = 2 * GROUPS
PART = 10_000  # words compared with a leaf at once
EDGE = 20     # letters compared at once; longer words are compared one by one
STEP = 8      # levels counted by one job
LEAF = 64     # subtrees of so few words are compared word by word
MOST = 200    # higher counts are stored as this one, which only adds candidates
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """The words of ``docs`` (text) with A to Z lower-cased, and how often each occurs (n)."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), 0)).alias("run")).where(F.length("run") >= min_letters)
    # Other capitals stay, so lower() would do too much where there are any.
    plain = F.when(F.col("run").rlike("[À-ÿ]"), F.translate("run", UPPER, LOWER)).otherwise(F.lower("run"))
    return runs.groupBy(plain.alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def letter_counts(words: list[str]) -> np.ndarray:
    """One row of ``LEVELS`` counts per word: each letter group in the whole word, then in its head."""
    return np.hstack([_group_counts(words), _group_counts([w[:HEAD] for w in words])])


def _group_counts(words: list[str]) -> np.ndarray:
    letters = ORDER[np.frombuffer("".join(words).encode("utf-32-le"), "<u4") % GROUPS]
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(owner * GROUPS + letters, minlength=len(words) * GROUPS).reshape(-1, GROUPS)
    return np.minimum(counts, MOST).astype(np.int16)


def _marks(counts: np.ndarray) -> np.ndarray:
    """Letter counts as bits, of which two words differ in as many as their counts do. Counts above two look alike."""
    bits = np.hstack([counts > 0, counts > 1])
    return np.packbits(bits, axis=1).view(np.uint64).ravel()


def letter_marks(words: list[str]) -> tuple[np.ndarray, ...]:
    """The marks of each word's letters, of its first and of its last few letters."""
    return tuple(_marks(_group_counts(part)) for part in (words, [w[:HEAD] for w in words], [w[-HEAD:] for w in words]))


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced code point turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(map(operator.ne, a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) != 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same:] == b[same + 1:]


def _spend(apart: np.ndarray, surplus: np.ndarray, deficit: np.ndarray) -> tuple[np.ndarray, ...]:
    """The words whose budget allows a letter count that is ``apart`` from theirs, and what is left of it."""
    surplus, deficit = surplus - np.maximum(apart, 0), deficit + np.minimum(apart, 0)
    on = np.flatnonzero((surplus >= 0) & (deficit >= 0))
    return on, surplus[on], deficit[on]


def subtrees_within_budget(words: np.ndarray, split: set[bytes]) -> Iterator[tuple[bytes, np.ndarray]]:
    """The unsplit subtrees, each with the words (rows of letter counts) that may have others one edit away there."""
    full = np.ones(len(words), dtype=np.int16)
    open_ = [(b"", np.arange(len(words)), full, full)]
    while open_:
        node, who, surplus, deficit = open_.pop()
        if len(node) == GROUPS:  # the heads are compared with a budget of their own
            surplus = deficit = full[:len(who)]
        own = words[who, len(node)]
        for count in range(max(int(own.min()) - 1, 0), int(own.max()) + 2):
            on, more, less = _spend(count - own, surplus, deficit)
            if len(on):
                child = node + bytes([count])
                if child in split:
                    open_.append((child, who[on], more, less))
                else:
                    yield child, who[on]


def words_within_budget(stored: np.ndarray, words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """The leaves of a subtree (``stored``, letter counts in sorted order) as first and end, each with its possible words.

    A depth-first search that takes all words down the trie together; each keeps its own budget.
    """
    full = np.ones(len(words), dtype=np.int16)
    open_ = [(0, len(stored), 0, np.arange(len(words)), full, full)]
    while open_:
        low, high, level, who, surplus, deficit = open_.pop()
        if high - low <= LEAF or level == LEVELS:
            yield low, high, who
            continue
        if level == GROUPS:
            surplus = deficit = full[:len(who)]
        column, own = stored[low:high, level], words[who, level]
        starts = np.flatnonzero(np.diff(column, prepend=-1))
        for start, end in zip(starts, [*starts[1:], high - low]):
            on, more, less = _spend(column[start] - own, surplus, deficit)
            if len(on):
                open_.append((low + int(start), low + int(end), level + 1, who[on], more, less))


def _letters(words: list[str]) -> np.ndarray:
    """The first ``EDGE`` letters of each word, one row per word."""
    return np.array([w[:EDGE] for w in words], dtype=f"U{EDGE}").view(np.uint32).reshape(len(words), EDGE)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many letters the rows of ``a`` and ``b`` have in common from the start."""
    return np.logical_and.accumulate(a == b, axis=1).sum(axis=1)


def near_pairs(names: list[str], stored: np.ndarray) -> Iterator[tuple[int, int]]:
    """All pairs of a word (its place in ``names``) and a stored one (a place listed in ``stored``) one edit away.

    Words one edit apart are equal before and after the edit, which is checked for many pairs together.
    """
    counts, marks = letter_counts(names), letter_marks(names)
    starts, ends, size = _letters(names), _letters([w[::-1] for w in names]), np.array([len(w) for w in names])
    stored = stored[np.lexsort(counts[stored].T[::-1])]
    for low, high, who in words_within_budget(counts[stored], counts):
        for first in range(0, len(who), PART):
            some, entries = who[first:first + PART], stored[low:high]
            close = np.ones((len(entries), len(some)), dtype=bool)
            for part in marks:
                close &= np.bitwise_count(part[entries][:, None] ^ part[some]) <= 2
            entry, word = np.nonzero(close)
            entry, word = entries[entry], some[word]
            before, after = _common(starts[entry], starts[word]), _common(ends[entry], ends[word])
            longer = np.maximum(size[entry], size[word])
            possible = (before + after >= longer - 1) | (longer > EDGE)
            for there, k in zip(entry[possible].tolist(), word[possible].tolist()):
                if one_edit_apart(names[k], names[there]):
                    yield k, there


def _split_nodes(counted: DataFrame, most_words: int) -> set[bytes]:
    """The nodes of the trie (as their counts so far) that hold more than ``most_words`` words.

    At most ``most_words`` words remain below any other node, so there are fewer
    than ``LEVELS`` x words / ``most_words`` of them, a few dozen per million words.
    """
    split, rest = {b""}, counted.select("counts")
    for level in range(0, LEVELS, STEP):
        nodes = F.transform(F.sequence(F.lit(level + 1), F.lit(min(level + STEP, LEVELS - 1))),
                            lambda k: F.substr("counts", F.lit(1), k))
        large = [bytes(r["node"]) for r in rest.select(F.explode(nodes).alias("node")).groupBy("node").count()
                 .where(F.col("count") > most_words).select("node").collect()]
        split.update(large)
        if not any(len(node) == level + STEP for node in large):
            break
        rest = rest.where(F.substr("counts", F.lit(1), F.lit(level + STEP)).isin([n for n in large if len(n) == level + STEP]))
    return split


def near_words(words: DataFrame, most_words: int = 50_000) -> DataFrame:
    """For each word of ``words`` (word, n; no word twice) that has others one edit away: how many, and the most frequent.

    Columns: word, n_near, near (of the near words the one with the largest n,
    then the smallest in code-point order) and near_n.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = letter_counts(batch.column("word").to_pylist()).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([row.tobytes() for row in counts], pa.binary())],
                                             ["word", "n", "counts"])

    table = saved(words.select("word", "n").mapInArrow(counted, "word string, n long, counts binary"), "word-letters")
    split = _split_nodes(table, most_words)

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.frombuffer(b"".join(batch.column("counts").to_pylist()), np.uint8).reshape(-1, LEVELS)
            for node, who in subtrees_within_budget(counts.astype(np.int16), split):
                at_home = (counts[who, :len(node)] == np.frombuffer(node, np.uint8)).all(1)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(node), len(who)), *batch.select(["word", "n"]).take(pa.array(who)).columns, pa.array(at_home)],
                    ["node", "word", "n", "stored"])

    def searched(group: pd.DataFrame) -> pd.DataFrame:
        names, n = group["word"].tolist(), group["n"].tolist()
        best: dict[int, tuple] = {}
        for k, other in near_pairs(names, np.flatnonzero(group["stored"].to_numpy())):
            rank = (-n[other], names[other])
            number, before = best.get(k, (0, rank))
            best[k] = number + 1, min(before, rank)
        return pd.DataFrame([(names[k], number, near, -minus) for k, (number, (minus, near)) in best.items()],
                            columns=["word", "n_near", "near", "near_n"])

    found = (table.mapInArrow(routed, "node binary, word string, n long, stored boolean")
             .groupBy("node").applyInPandas(searched, "word string, n_near long, near string, near_n long"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.minus")).alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """For each word of ``forms`` (word, form): root, the last word that its forms lead to.

    Each round doubles the distance covered. A form is more frequent than its word, so no chain returns.
    """
    roots = saved(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling-roots")
    while not roots.where("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                 F.col("next").isNotNull().alias("moved")), "spelling-roots")
    return roots.drop("moved")


def spelling_variants(docs: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """The words of ``docs`` (text), each with the usual spelling it is probably a variant of.

    A word is a run of Latin letters with A to Z lower-cased, of ``min_letters``
    letters or more, that occurs ``min_count`` times or more in all texts
    together. Columns:

    * word and n, its number of occurrences
    * form: the most frequent word one edit away (ties: the smallest), if it is at least ``ratio`` times as frequent; else null
    * root: where the form, its form and so on lead; the word itself if it has no form
    * n_near: how many words are one edit away
    * form_n: the form's occurrences

    Null and empty texts have no words, repeated rows count as often as they
    occur, other columns are ignored, and an empty table gives an empty result.
    """
    words = saved(word_counts(docs, min_letters, min_count), "word-counts")
    joined = words.join(near_words(words), "word", "left").withColumn("usual", F.col("near_n") >= ratio * F.col("n"))
    forms = saved(joined.select("word", F.when(F.col("usual"), F.col("near")).alias("form"), "n",
                                F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                F.when(F.col("usual"), F.col("near_n")).alias("form_n")), "spelling-forms")
    return (forms.join(_roots(forms.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
