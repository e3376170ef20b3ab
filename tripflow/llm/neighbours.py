"""Nearest neighbours by inner product through a permutation index.

A few vectors serve as pivots.  Every vector is represented by its nearest
pivots in order, and posted with its rank to the inverted file of each.  A query
walks the files of its own nearest pivots and adds up how well the two orders
agree, which is Spearman's footrule between them; the best of what it met are
ranked again by their true inner product.

The index is built shard by shard, once, and all queries stream past every shard.
So each vector is moved once, however many queries there are, and a pivot that is
near to very many vectors only makes one file in each shard longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 256
PREFIX = 64
#: Of the vectors in a shard, the share that is ranked again.
SHORTLIST = 0.25
SHARD_ROWS = 1 << 14
#: Vectors ranked again for each neighbour wanted, at least; fewer would leave small shards to chance.
LEAST_LISTED = 10
RESULT = "query_id long, vec_id long, score double"


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, longest: float, stored: bool = True) -> np.ndarray:
    """For each vector its nearest pivots, nearest first.

    Stored vectors get one more coordinate, which brings them all to the length of
    the longest; queries get 0 there.  Distance then orders as inner product does.
    """
    near = vectors @ pivots.T
    if stored:
        lift = [np.sqrt(np.maximum(0, longest - np.einsum("ij,ij->i", x, x))) for x in (vectors, pivots)]
        near += np.outer(*lift)
    return np.argsort(-near, axis=1, kind="stable")[:, :PREFIX]


class PermutationIndex:
    """The inverted files of one shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, longest: float,
                 shortlist: float = SHORTLIST):
        self.ids, self.vectors, self.pivots, self.longest = ids, vectors, pivots, longest
        order = nearest_pivots(vectors, pivots, longest)
        rows = np.argsort(order.ravel(), kind="stable")
        ends = np.cumsum(np.bincount(order.ravel(), minlength=len(pivots)))[:-1]
        self.files = list(zip(np.split(rows // order.shape[1], ends), np.split((rows % order.shape[1]).astype(np.int32), ends),
                              strict=True))
        self.shortlist = shortlist

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """For each query the ids and scores of its ``k`` nearest in this shard, ties to smaller ids."""
        found = []
        listed = min(len(self.ids), max(LEAST_LISTED * k, int(len(self.ids) * self.shortlist)))
        routes = nearest_pivots(queries, self.pivots, self.longest, stored=False)
        for query_id, query, route in zip(query_ids, queries, routes, strict=True):
            agreement = np.zeros(len(self.ids), np.int32)
            for rank, pivot in enumerate(route):
                rows, ranks = self.files[pivot]
                agreement[rows] += PREFIX - np.maximum(rank, ranks)
            near = np.argpartition(-agreement, listed - 1)[:listed]
            near = near[self.ids[near] != query_id]
            rough = self.vectors[near] @ query
            if len(near) > k:  # single precision picks, with room for its error, what double precision ranks
                room = 1e-5 * np.sqrt(self.longest) * np.linalg.norm(query)
                near = near[rough >= np.partition(rough, -k)[-k] - room]
            score = (self.vectors[near].astype(np.float64) * query.astype(np.float64)).sum(axis=1)
            best = np.lexsort((self.ids[near], -score))[:k]
            found.append((query_id, self.ids[near][best], score[best]))
        return found


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(-1, size)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id",
                       vector: str = "embedding", shortlist: float = SHORTLIST) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``(query_id, rank, vec_id, score)``.

    ``queries`` has the columns of ``vectors``.  Vectors that are null, zero, hold
    null or non-finite components or have another length than most take no part,
    nor do rows without an id.  Rows with the query's own id are no candidates.  Of
    queries that share an id the smallest vector is searched for.

    ``shortlist`` is the share of the vectors that are ranked by their true inner
    product.  With 1 all of them are, and the result is exact.
    """
    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(key).alias("id"), F.col(vector).cast("array<float>").alias("vector"))
        sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.filter(F.col("id").isNotNull() & sound & F.exists("vector", lambda x: x != 0))

    spark = vectors.sparkSession
    rows = usable(vectors)
    norm = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    common = (rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(norm).alias("longest"))
              .orderBy(F.desc("n"), "size").first())
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, longest = common["size"], common["longest"]
    rows = rows.filter(F.size("vector") == size)
    asked = usable(queries).filter(F.size("vector") == size).groupBy("id").agg(F.min("vector").alias("vector"))
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").collect()
    pivots = np.array([r["vector"] for r in drawn], np.float32)
    shards = -(-common["n"] // SHARD_ROWS)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        index = None
        for batch in batches:  # one shard: its vectors, then the queries
            own = batch.num_rows - batch["asked"].true_count
            if own:
                held.append(batch.slice(0, own))
            if own == batch.num_rows or not held and index is None:
                continue
            if index is None:
                ids = np.concatenate([b["id"].to_numpy() for b in held])
                index = PermutationIndex(ids, np.concatenate([_matrix(b["vector"], size) for b in held]), pivots, longest, shortlist)
                held.clear()
            wanted = batch.slice(own)
            found = index.search(wanted["id"].to_numpy(), _matrix(wanted["vector"], size), k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([q for q, _, _ in found], [len(ids) for _, ids, _ in found]), pa.int64()),
                 pa.array(np.concatenate([ids for _, ids, _ in found]), pa.int64()),
                 pa.array(np.concatenate([scores for _, _, scores in found]))], ["query_id", "vec_id", "score"])

    shard = F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).cast("int")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    sent = rows.select(shard.alias("shard"), F.lit(False).alias("asked"), F.col("id").cast("long").alias("id"), "vector").union(
        asked.select(everywhere.alias("shard"), F.lit(True), F.col("id").cast("long"), "vector"))
    each = sent.repartitionById(shards, "shard").sortWithinPartitions("asked").mapInArrow(search, RESULT)
    ranked = each.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
