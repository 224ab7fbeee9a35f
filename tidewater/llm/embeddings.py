"""Near-duplicate embeddings by cosine, found with an inverted multi-index."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import stars
from tidewater.llm.store import saved
from tidewater.operators.components import components

LEAST_COSINE = 0.95
#: The codebooks are fitted on so many vector components at most.
SAMPLE_COMPONENTS = 4_000_000
#: Vectors that a cell of the grid holds on average, and words of a codebook at most. A search that misses no
#: link visits a large share of the cells, so smaller ones would only multiply the copies sent to them.
CELL_VECTORS, MOST_WORDS = 2000, 1024
#: A cell's vectors and its visitors are compared in blocks of so many.
BLOCK_VECTORS = 2000


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    # Scaled first, so that squares of very large or small components stay finite.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def codebook(points: np.ndarray, words: int, rounds: int = 15) -> np.ndarray:
    """Centres of k-means; the start is spread evenly over the points."""
    centres = points[np.linspace(0, len(points) - 1, words).astype(int)]
    for _ in range(rounds):
        nearest = np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)
        sums, counts = np.zeros_like(centres), np.bincount(nearest, minlength=len(centres))
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


class Grid:
    """The product of two codebooks, one for each half of the vectors."""

    def __init__(self, sample: np.ndarray, words: int):
        self.half = sample.shape[1] // 2
        self.words = words
        self.books = [codebook(sample[:, : self.half], words), codebook(sample[:, self.half :], words)]
        self._gaps = [np.maximum(2 * np.linalg.norm(b[:, None] - b[None], axis=2), 1e-12) for b in self.books]

    def bounds(self, vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each vector's cell, and for each half the squared distance to every word's region."""
        nearest, regions = [], []
        for part, book, gap in zip((vectors[:, : self.half], vectors[:, self.half :]), self.books, self._gaps):
            far = (book**2).sum(1) - 2 * part @ book.T
            own = np.argmin(far, axis=1)
            away = (far - far[np.arange(len(far)), own][:, None]) / gap[own]
            away[np.arange(len(far)), own] = 0
            nearest.append(own)
            regions.append(away**2)
        return nearest[0] * self.words + nearest[1], regions

    def visits(self, regions: list[np.ndarray], reach: float) -> list[np.ndarray]:
        """Cells of each vector from the nearest on, as far as ``reach``.

        The multi-sequence traversal: both halves' words are taken in order of
        distance, and a pair of words is next when its sum is the smallest left.
        """
        found = []
        for first, second in zip(*regions):
            a, b = np.flatnonzero(first <= reach), np.flatnonzero(second <= reach)
            sums = first[a][:, None] + second[b]
            order = np.argsort(sums, axis=None)[: np.count_nonzero(sums <= reach)]
            found.append((a[order // len(b)] * self.words + b[order % len(b)]).astype(np.int64))
        return found


def dealt(placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The vectors that live in each cell and those that visit it, in blocks: each ``home`` meets each ``guest`` once."""
    columns = ["node", "copies", "embedding", "cell"]
    # At most MOST_WORDS squared cells, whatever the number of vectors.
    blocks = lambda cells, name: cells.groupBy("at").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias(name))
    living, visiting = placed.withColumn("at", F.col("cell")), placed.withColumn("at", F.explode("visits"))
    sizes = F.broadcast(blocks(living, "homes").join(blocks(visiting, "guests"), "at"))
    one = lambda count: F.pmod(F.xxhash64("node", "at"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    homes = living.join(sizes, "at").select(*columns, "at", one("homes").alias("home"), every("guests").alias("guest"))
    return homes, visiting.join(sizes, "at").select(*[F.col(c).alias(c) for c in [*columns, "at"]], one("guests").alias("guest"), every("homes").alias("home"))


def link_counts(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Links among distinct ``vectors`` of one width (``node``, ``copies``, ``embedding``), one row per node and block.

    ``links`` counts the linked vectors with their copies, ``root`` is the
    smallest node reached within the block. Every link is found: its ends are
    no farther apart than the traversal goes. The end in the lower cell visits
    the other's, where the link is counted for both.
    """
    spark = vectors.sparkSession
    count, width = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not count:
        return spark.createDataFrame([], "node long, root long, links long")
    words = min(MOST_WORDS, math.ceil(math.sqrt(count / CELL_VECTORS)))
    sample = vectors.select("embedding").orderBy(F.xxhash64("node")).limit(max(words, SAMPLE_COMPONENTS // width)).toPandas()
    sample = _unit(np.stack(sample["embedding"].to_numpy()))
    grid = Grid(sample, min(words, len(sample)))
    # The squared distance of two unit vectors at the least cosine, and some room for rounding.
    reach = 2 - 2 * least + 1e-6

    def place(frames):
        for frame in frames:
            cell, regions = grid.bounds(_unit(np.stack(frame["embedding"].to_numpy())))
            yield frame.assign(cell=cell, visits=[v[v >= own] for own, v in zip(cell, grid.visits(regions, reach))])

    placed = saved(vectors.mapInPandas(place, "node long, copies long, embedding array<float>, cell long, visits array<long>"), "embedding-cells")
    homes, guests = dealt(placed)
    keys = ["at", "home", "guest"]

    def compare(home: pd.DataFrame, guest: pd.DataFrame) -> pd.DataFrame:
        ends = []
        if len(home) and len(guest):
            there = _unit(np.stack(home["embedding"].to_numpy()))
            h_node, h_copies, h_cell = (home[c].to_numpy() for c in ("node", "copies", "cell"))
            for i in range(0, len(guest), 500):
                part = guest.iloc[i : i + 500]
                g_node, g_copies, g_cell = (part[c].to_numpy() for c in ("node", "copies", "cell"))
                g, h = np.nonzero(_unit(np.stack(part["embedding"].to_numpy())) @ there.T >= least)
                g, h = g[g_node[g] != h_node[h]], h[g_node[g] != h_node[h]]
                if not len(g):
                    continue
                one_way = g_cell[g] != h_cell[h]
                node, root = stars(g_node[g], h_node[h])
                ends.append(pd.DataFrame({"node": node, "root": root, "links": 0}))
                ends.append(pd.DataFrame({"node": g_node[g], "root": g_node[g], "links": h_copies[h]}).groupby(["node", "root"], as_index=False).sum())
                back = pd.DataFrame({"node": h_node[h[one_way]], "root": h_node[h[one_way]], "links": g_copies[g[one_way]]})
                ends.append(back.groupby(["node", "root"], as_index=False).sum())
        return pd.concat(ends).groupby(["node", "root"], as_index=False).sum() if ends else pd.DataFrame({"node": [], "root": [], "links": []})

    return homes.groupBy(*keys).cogroup(guests.groupBy(*keys)).applyInPandas(compare, "node long, root long, links long")


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` (the smallest vec_id reached) and ``kept`` for every row.

    Two vectors link at a cosine of ``least`` or more, in double precision.
    Vectors that are null, empty, zero or hold a null, infinite or NaN
    component link with nothing; the others link with those of their own width.
    Equal vectors are compared once and count as so many links. Rows that
    repeat a vec_id are all kept and count each; an empty table gives no rows.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    sound = F.coalesce(sound, F.lit(False)) & F.col("vec_id").isNotNull()
    distinct = saved(rows.filter(sound).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "embeddings")
    width = F.size("embedding")
    widths = [r["width"] for r in distinct.groupBy(width.alias("width")).count().filter("count > 1").collect()]
    # Without a width that two vectors share, an empty search gives the columns.
    searched = [link_counts(distinct.filter(width == w).select("node", "copies", "embedding"), least) for w in widths or [0]]
    found = saved(reduce(DataFrame.unionByName, searched), "embedding-links")
    classes = components(found.select("node", "root").filter("node != root"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = distinct.join(counts, "node", "left").join(classes, "node", "left")
    known = joined.select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    linked = rows.filter(sound).join(known, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.filter(~sound).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def document_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and classes of all embeddings of a folder."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
