"""Near-duplicate documents by SimHash fingerprints and a vantage-point tree.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a
text's word shingles. Fingerprints that differ in few bits belong to similar
texts. To find all close pairs without comparing everything, a tree of vantage
points deals the fingerprints out to shards by Hamming distance: a node sends
those within its radius inwards, the others outwards, and those just outside
both ways. By the triangle inequality two close fingerprints always share a
shard, where the same splits go on until brute force is cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.partners import possible_partners
from ledgerloom.llm.storage import saved

Node = tuple  # (vantage point, radius, inner, outer), or a shard's number for a leaf


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the text's word shingles, repeats included, as a signed 64-bit integer.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text of fewer words than a shingle is one shingle; one without words gets 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, 42) for s in map(b" ".join, shingles)], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 10_000):
        ones += np.unpackbits(hashes[at:at + 10_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (long) of every row of ``docs`` (doc_id, text)."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def distance(points: np.ndarray, vantage: int) -> np.ndarray:
    return np.bitwise_count(points ^ np.uint64(vantage))


def split(points: np.ndarray, reach: int) -> tuple[int, int] | None:
    """A vantage point and radius that divide ``points`` well, or None if no tried point does."""
    best = None
    for vantage in points[:: max(1, len(points) // 8)][:8]:
        near = np.bincount(distance(points, vantage), minlength=65).cumsum()
        for radius in range(64):
            inner, outer = near[min(64, radius + reach)], len(points) - near[radius]
            if outer and (best is None or inner ** 2 + outer ** 2 < best[0]):
                best = (int(inner) ** 2 + int(outer) ** 2, int(vantage), radius)
    return best[1:] if best and best[0] < 0.8 * len(points) ** 2 else None


def divide(points: np.ndarray, vantage: int, radius: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks of what goes inwards and outwards; points less than ``reach`` beyond the radius go both ways."""
    far = distance(points, vantage)
    return far <= radius + reach, far > radius


def grow(sample: np.ndarray, weight: float, shard_rows: int, reach: int, shards: list[int]) -> Node | int:
    """A tree whose leaves hold about ``shard_rows`` points when each sampled point stands for ``weight``."""
    if len(sample) * weight > shard_rows and len(sample) >= 32 and (found := split(sample, reach)):
        inner, outer = divide(sample, *found, reach)
        return (*found, grow(sample[inner], weight, shard_rows, reach, shards),
                grow(sample[outer], weight, shard_rows, reach, shards))
    shards.append(len(shards))
    return shards[-1]


def route(points: np.ndarray, tree: Node | int, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the points that belong there."""
    if not len(points):
        return
    if isinstance(tree, int):
        yield tree, points
        return
    vantage, radius, inner, outer = tree
    inwards, outwards = divide(points, vantage, radius, reach)
    yield from route(points[inwards], inner, reach)
    yield from route(points[outwards], outer, reach)


def close_links(points: np.ndarray, reach: int, leaf: int = 1_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all distinct ``points`` within ``reach`` bits: at most one per point and block, not all pairs."""
    if len(points) > leaf and (found := split(points, reach)):
        for part in divide(points, *found, reach):
            yield from close_links(points[part], reach, leaf)
        return
    root = np.arange(len(points))
    for start in range(0, len(points), 256):
        rows, others = np.nonzero(np.bitwise_count(points[start:start + 256, None] ^ points[None, start:]) <= reach)
        rows, others = rows + start, others + start
        while len(rows):
            a, b = root[rows], root[others]
            apart = a != b
            rows, others, a, b = rows[apart], others[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    linked = root != np.arange(len(points))
    yield points[linked], points[root[linked]]


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2, shard_rows: int = 50_000,
                      sample_rows: int = 50_000) -> DataFrame:
    """Links (a, b) that connect the distinct ``fingerprints`` (fingerprint) at most ``max_bits`` apart.

    The tree is fitted to about ``sample_rows`` fingerprints drawn by hash; all
    of them are dealt out and compared.
    """
    count = fingerprints.count()
    share = min(1.0, sample_rows / max(count, 1))
    drawn = fingerprints.where((F.xxhash64("fingerprint").bitwiseAND(0xFFFFF) / 0x100000) < share)
    sample = np.array([r[0] for r in drawn.orderBy("fingerprint").collect()], dtype=np.int64).view(np.uint64)
    tree = grow(np.random.default_rng(1).permutation(sample), 1 / share, shard_rows, max_bits, [])

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, points in route(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64), tree, max_bits):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(points), shard, np.int32)),
                                                  pa.array(points.view(np.int64))], ["shard", "fingerprint"])

    def linked(shard: pa.Table) -> pa.Table:
        points = np.unique(shard.column("fingerprint").to_numpy()).view(np.uint64)
        found = list(close_links(points, max_bits))
        a, b = (np.concatenate([f[k] for f in found]).view(np.int64) for k in (0, 1))
        return pa.table({"a": a, "b": b})

    return (fingerprints.mapInArrow(dealt, "shard int, fingerprint long").groupBy("shard")
            .applyInArrow(linked, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, fingerprint and component_id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; component_id is the smallest doc_id that links lead to, the row's
    own included (null only if all of them are null). The fingerprint has 16
    hexadecimal digits. Null, empty and blank texts have fingerprint zero and
    are linked like any other. Rows with equal ids, and equal texts, each give a
    row. An empty table gives an empty result; other columns are ignored.
    """
    prints = saved(with_fingerprints(docs, shingle_words), "fingerprints")
    groups = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint-groups")
    roots = connected_components(fingerprint_links(groups.select("fingerprint"), max_bits), "a", "b")
    rooted = groups.join(roots, groups["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", "root")
    least = rooted.where("root is not null").groupBy("root").agg(F.min("first").alias("least"))
    found = rooted.join(least, "root", "left").select("fingerprint", F.coalesce("least", "first").alias("component_id"))
    return prints.join(found, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the row with the smallest doc_id stays.

    Rows without a doc_id stay. Of rows that share the smallest id, all stay.
    """
    dropped = saved(near_duplicates(docs, shingle_words, max_bits).where("doc_id != component_id").select("doc_id").distinct(),
                    "near-duplicates")
    marked = possible_partners(docs, dropped, ["doc_id"])
    apart, rest = marked.where("not may_match"), marked.where("may_match").join(dropped, "doc_id", "left_anti")
    return apart.select(*docs.columns).unionAll(rest.select(*docs.columns))
