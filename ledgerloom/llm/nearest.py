"""Approximate nearest neighbours with randomly rotated one-bit codes.

Vectors are grouped into cells around centroids. Inside a cell each vector is
its offset from the centroid: a length, a direction of which only the signs
after a random rotation are kept (packed bits), and a scalar that says how well
these signs represent it. From these alone a query's inner product with the
vector is estimated within a known error. Only vectors that may be among the
nearest by that bound are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.storage import saved


class Codebook:
    """Centroids and a random rotation for vectors of one length."""

    def __init__(self, sample: np.ndarray, cells: int, seed: int = 5):
        rng, sample = np.random.default_rng(seed), np.unique(sample, axis=0)
        self.centroids = sample[rng.choice(len(sample), min(cells, len(sample)), replace=False)]
        for _ in range(10):
            nearest = self.cells_of(sample, 1)[:, 0]
            sizes = np.bincount(nearest, minlength=len(self.centroids))
            sums = np.zeros_like(self.centroids)
            np.add.at(sums, nearest, sample)
            self.centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], self.centroids)
        self.rotation = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2))[0]

    def cells_of(self, vectors: np.ndarray, count: int | None) -> np.ndarray:
        """The ``count`` nearest cells of each vector, or all."""
        far = (self.centroids ** 2).sum(1) - 2 * vectors @ self.centroids.T
        return np.argsort(far, axis=1, kind="stable")[:, :count]

    def encode(self, vectors: np.ndarray, cell: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Packed signs of the rotated offsets, the offsets' lengths, and how well the signs fit (0 to 1)."""
        offsets = (vectors - self.centroids[cell]) @ self.rotation
        lengths = np.linalg.norm(offsets, axis=1)
        fit = np.abs(offsets).sum(1) / np.maximum(lengths, 1e-300) / np.sqrt(offsets.shape[1])
        return np.packbits(offsets > 0, axis=1), lengths, np.where(lengths > 0, fit, 1.0)

    def bounds(self, queries: np.ndarray, cell: int, codes: np.ndarray, lengths: np.ndarray, fit: np.ndarray,
               sure: float = 3.0) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of squared distances, ``sure`` standard errors around the estimate."""
        size = queries.shape[1]
        signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
        offsets = (queries - self.centroids[cell]) @ self.rotation
        own = np.linalg.norm(offsets, axis=1)[:, None]
        inner = offsets.astype(np.float32) @ signs.T / np.sqrt(size) / fit
        error = sure * own * np.sqrt((1 - np.minimum(fit, 1) ** 2) / fit ** 2 / max(size - 1, 1))
        middle, scale = own ** 2 + lengths ** 2, 2 * lengths
        return middle - scale * (inner + error), middle - scale * (inner - error)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (array<double>) of the vectors that take part, one for each vec_id.

    Left out are rows without an id and vectors that are null, empty, all zero
    or hold a null, NaN or infinite component. Of several vectors under one id
    the smallest in array order counts.
    """
    ok = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = vectors.where(F.col("vec_id").isNotNull() & ok & F.exists("embedding", lambda x: x != 0))
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def nearest_neighbours(vectors: DataFrame, every: int = 100, k: int = 10, cell_rows: int = 20_000,
                       probes: int | None = None, sample_rows: int = 20_000) -> DataFrame:
    """The ``k`` nearest other vectors of each one whose vec_id is divisible by ``every``.

    Columns: query_id, rank (from 1), vec_id and score, the exact Euclidean
    distance; ties go to the smaller vec_id. With fewer than ``k`` others, all
    are returned. ``vectors`` has vec_id and embedding; ``usable`` says which
    take part, and of those only vectors of the most frequent length do. An
    empty table gives an empty result.

    The codebook is fitted to about ``sample_rows`` vectors; all are indexed. A
    query looks through the codes of all cells, or of its ``probes`` nearest ones,
    which saves work but loses neighbours unless the vectors form clusters.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    rows = saved(usable(vectors), "vectors")
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("embedding") == length["n"])
    drawn = rows.where((F.xxhash64("vec_id").bitwiseAND(0xFFFFF) / 0x100000) < sample_rows / length["count"])
    sample = np.array([r[0] for r in (drawn if length["count"] > 1_000 else rows).orderBy("vec_id")
                       .select("embedding").collect()])
    book = spark.sparkContext.broadcast(Codebook(sample, min(4_096, -(-length["count"] // cell_rows))))

    def placed(count: int | None):
        def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    found = book.value.cells_of(_matrix(batch["embedding"]), count)
                    yield batch.loc[batch.index.repeat(found.shape[1])].assign(cell=found.ravel())
        return cells

    # Of equal vectors only the k + 1 smallest ids can be among a query's nearest.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    indexed = (rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
               .mapInPandas(placed(1), "vec_id long, embedding array<double>, cell int"))
    asked = (rows.where(F.col("vec_id") % every == 0)
             .mapInPandas(placed(probes), "vec_id long, embedding array<double>, cell int"))
    indexed, asked = saved(indexed, "indexed-vectors"), saved(asked, "asked-vectors")

    # Large cells are searched in parts: every part of the vectors with every part of the queries.
    def parts(of: DataFrame, name: str) -> DataFrame:
        return of.groupBy("cell").agg(F.ceil(F.count("*") / cell_rows).cast("int").alias(name))

    sizes = F.broadcast(parts(indexed, "v_parts").join(parts(asked, "q_parts"), "cell"))  # at most one row per centroid

    def dealt(of: DataFrame, own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(own[0])
        return of.join(sizes, "cell").select("vec_id", "embedding", "cell", part,
                                             F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[0]))

    def search(key: tuple, near: pd.DataFrame, ask: pd.DataFrame) -> pd.DataFrame:
        if not len(near) or not len(ask):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        cell, ids, points = key[0], near["vec_id"].to_numpy(), _matrix(near["embedding"])
        codes, found = book.value.encode(points, cell), []
        for start in range(0, len(ask), 200):
            some = ask.iloc[start:start + 200]
            queries = _matrix(some["embedding"])
            low, high = book.value.bounds(queries, cell, *codes)
            enough = np.partition(high, min(k, len(ids) - 1), axis=1)[:, min(k, len(ids) - 1)]
            for query, own, maybe in zip(queries, some["vec_id"], low <= enough[:, None]):
                picked = np.flatnonzero(maybe & (ids != own))
                score = np.sqrt(((points[picked] - query) ** 2).sum(1))
                best = np.lexsort((ids[picked], score))[:k]
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids[picked][best], "score": score[best]}))
        return pd.concat(found)

    by = ["cell", "v", "q"]
    found = (dealt(indexed, "v_parts", "q_parts").groupBy(*by).cogroup(dealt(asked, "q_parts", "v_parts").groupBy(*by))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
