"""Near-duplicate embeddings by quantised tile products.

Vectors are cut into tiles. A pair of tiles is compared through 8-bit values
first; the rounding error of every vector is known exactly, so the product and
the two errors bound the true cosine, and only pairs that may reach the
threshold are computed again in double precision. Tiles hold vectors that lie
near the same pivot, and pairs of tiles whose angles rule out a link are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymon.llm.components import components, smallest_members
from paymon.session import cut_lineage, ship_package

THRESHOLD = 0.95
TILE = 2048


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision from a column of equally long lists."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values, their step, and the length of what rounding took away."""
    step = np.abs(x).max(1) / 127
    q = np.rint(x / step[:, None]).astype(np.int8)
    return q, step, np.sqrt(((x - q * step[:, None]) ** 2).sum(1))


def linked_pairs(x: np.ndarray, y: np.ndarray, threshold: float = THRESHOLD) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs of unit vectors whose cosine reaches the threshold."""
    (qx, sx, ex), (qy, sy, ey) = _quantise(x), _quantise(y)
    found = []
    for a in range(0, len(x), 512):
        part = slice(a, a + 512)
        product = np.zeros((len(qx[part]), len(y)), dtype=np.float32)
        for d in range(0, x.shape[1], 1024):  # so many squares of 8-bit values add up exactly in single precision
            product += qx[part, d:d + 1024].astype(np.float32) @ qy[:, d:d + 1024].astype(np.float32).T
        # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'|, with |x'| <= 1 + |x - x'|
        least = (threshold - ex[part].max() - (1 + ex[part].max()) * ey - 1e-6) / sy
        i, j = np.nonzero(product * sx[part, None].astype(np.float32) >= least.astype(np.float32))
        i += a
        for b in range(0, len(i), 1 << 18):
            own = slice(b, b + (1 << 18))
            ok = np.einsum("nd,nd->n", x[i[own]], y[j[own]]) >= threshold
            found.append((i[own][ok], j[own][ok]))
    if not found:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _compare(key: tuple, table: pa.Table) -> pa.Table:
    """Links between the two tiles of a group: how many per vector, and a spanning forest."""
    table = table.sort_by([("tile", "ascending"), ("vec_id", "ascending")])
    tile, ids = table["tile"].to_numpy(), table["vec_id"].to_numpy()
    copies = table["copies"].to_numpy()
    x = _matrix(table["embedding"].combine_chunks())
    cut = int(np.searchsorted(tile, tile[0], side="right"))
    if key[0].as_py() == key[1].as_py():
        i, j = linked_pairs(x, x)
        i, j = i[i != j], j[i != j]
        links = np.bincount(i, copies[j], minlength=len(ids))
    elif cut < len(ids):
        i, j = linked_pairs(x[:cut], x[cut:])
        j = j + cut
        links = np.bincount(i, copies[j], minlength=len(ids)) + np.bincount(j, copies[i], minlength=len(ids))
    else:
        i = j = np.zeros(0, dtype=np.int64)
        links = np.zeros(len(ids))
    root = smallest_members(len(ids), i, j)
    own = np.flatnonzero(links)
    return pa.table({"vec_id": ids[own], "links": links[own].astype(np.int64), "root": ids[root[own]]})


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id and kept per row of ``vectors`` (vec_id, embedding).

    Two vectors link when their cosine is at least 0.95. Null and zero vectors,
    and those with null or non-finite components, link with nothing, and neither
    do vectors of different lengths. Equal vectors are compared once, and a
    repeated row is a vector of its own, linked with the first.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    v = F.col("embedding")
    usable = (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(usable, F.transform(v, lambda x: x + F.lit(0).cast("float"))).alias("embedding"))
    distinct = cut_lineage(rows.where("embedding is not null").groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).withColumn("dim", F.size("embedding")))
    edges, counts = None, None
    for dim, n in sorted((r.dim, r["count"]) for r in distinct.groupBy("dim").count().collect()):
        found = cut_lineage(_tile_links(distinct.where(F.col("dim") == dim), n))
        edges = found if edges is None else edges.unionAll(found)
    if edges is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                              F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    counts = edges.groupBy("vec_id").agg(F.sum("links").alias("links"))
    roots = components(edges.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    classes = distinct.join(counts, "vec_id", "left").join(roots, F.col("vec_id") == F.col("node"), "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id"))
    return rows.join(classes, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def _tile_links(distinct: DataFrame, n: int) -> DataFrame:
    """Links per vector and spanning forests of all pairs of tiles that may hold a link."""
    spark = distinct.sparkSession
    wanted = max(1, -(-n // TILE))
    pivots = _matrix(pa.array([r.embedding for r in distinct.select("embedding", "vec_id").orderBy(
        F.xxhash64("vec_id")).limit(wanted).collect()]))
    held = spark.sparkContext.broadcast(pivots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = _matrix(batch.column("embedding")) @ held.value.T
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(near.argmax(1)), pa.array(np.arccos(np.clip(near.max(1), -1, 1)))],
                    names=[*batch.schema.names, "cell", "angle"])

    fields = "embedding array<float>, vec_id long, copies long"
    placed = cut_lineage(distinct.select("embedding", F.col("vec_id").cast("long"), "copies")
                         .mapInArrow(place, fields + ", cell long, angle double"))
    cells = sorted(placed.groupBy("cell").agg(F.count("*"), F.max("angle")).collect())
    tiles, first, owner = [], {}, []
    for cell, size, _ in cells:
        first[cell] = (len(tiles), -(-size // TILE))
        owner += [cell] * first[cell][1]
        tiles += range(len(tiles), len(tiles) + first[cell][1])
    radius = {c: r for c, _, r in cells}
    between = np.arccos(np.clip(pivots @ pivots.T, -1, 1))
    reach = np.arccos(THRESHOLD) + 1e-6
    partners = {c: [t for t in tiles if between[c, owner[t]] <= radius[c] + radius[owner[t]] + reach] for c in first}
    plan = spark.sparkContext.broadcast((first, partners))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, partners = plan.value
        for batch in batches:
            cell, ids = batch.column("cell").to_pylist(), batch.column("vec_id").to_pylist()
            own = np.array([first[c][0] + (i * 0x9E3779B1 >> 7) % first[c][1] for c, i in zip(cell, ids)], dtype=np.int64)
            times = np.array([len(partners[c]) for c in cell], dtype=np.int64)
            other = np.concatenate([partners[c] for c in cell]).astype(np.int64) if len(cell) else own
            row = np.repeat(np.arange(len(cell)), times)
            for a in range(0, len(row), 1 << 14):
                r, o, t = row[a:a + (1 << 14)], own[row[a:a + (1 << 14)]], other[a:a + (1 << 14)]
                part = batch.select(["embedding", "vec_id", "copies"]).take(pa.array(r))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(np.minimum(o, t)), pa.array(np.maximum(o, t)), pa.array(o)],
                    names=["embedding", "vec_id", "copies", "one", "two", "tile"])

    dealt = placed.mapInArrow(deal, fields + ", one long, two long, tile long")
    return dealt.groupBy("one", "two").applyInArrow(_compare, "vec_id long, links long, root long")
