"""Approximate nearest neighbours by inner product, over a graph that links each vector to close ones.

The graph starts from comparisons inside small cells of the table and then improves
by descent: the neighbours of one vector are introduced to each other, and
whoever finds a closer one replaces a link. A query walks the graph greedily, from
its best vectors so far to their neighbours, until none of them is new. Both are
rounds of joins over stored tables.

Equal vectors are one node. A vector gets one more coordinate that makes all nodes
equally long, so the smallest angle to a query is the largest inner product.
Nodes are compared by half-precision codes; final scores come from the given vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloader.llm.frames import stored
from lakeloader.llm.vectors import as_matrix, finite_vectors

LINKS = 40
DESCENTS = 2
# Every node is compared within the cells of its nearest pivots; cells have about CELL_ROWS * CELLS_PER_NODE nodes.
CELL_ROWS = 1600
CELLS_PER_NODE = 6
MOST_PIVOTS = 4096
# So many of a node's best neighbours link back to it, or nobody would find a node at the rim of the table.
LINKS_BACK = 12
# Links back to a much-linked node are kept in rows of about this many.
ROW_LINKS = 64
# Larger cells are dealt into blocks of this many nodes; the descent links nodes across blocks.
BLOCK_ROWS = 16_384
# Rows that a task gets at once. Each can hold the codes of all its neighbours, or many lists of links.
BATCH_ROWS = 256
# A query keeps this many nodes and expands so many of them in a round.
BEAM = 64
EXPANDED = 24
FIRST_PIVOTS = 8

LISTS = "node long, others array<long>, scores array<float>, fresh array<boolean>"


class Graph(NamedTuple):
    """``nodes``: ``node, vector, members, code``; ``links``: rows of a node with the codes of neighbours; ``pivots``: entry points."""

    nodes: DataFrame
    links: DataFrame
    pivots: list[tuple[int, bytes]]
    length: int


def _stored(frame: DataFrame, label: str) -> DataFrame:
    """``stored``, with batches of ``BATCH_ROWS`` rows, which bound what a task holds outside Spark's own memory."""
    conf, name = frame.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = conf.get(name)
    conf.set(name, str(BATCH_ROWS))
    try:
        return stored(frame, label)
    finally:
        conf.set(name, usual)


def _codes(codes: pa.Array) -> np.ndarray:
    """Half-precision codes as the rows of a matrix."""
    return np.frombuffer(b"".join(codes.to_pylist()), np.float16).reshape(len(codes), -1).astype(np.float32) if len(codes) else np.zeros((0, 1), np.float32)


def _coded(vector: Column, longest: float | None) -> Column:
    """A vector's code: scaled by the longest vector's length and filled up to it, or a query's own direction."""

    @F.arrow_udf("binary")
    def code(vectors: pa.Array) -> pa.Array:
        found = as_matrix(vectors)
        if not len(found):
            return pa.array([], pa.binary())
        found = found / (longest or np.abs(found).max(axis=1, keepdims=True))
        squares = (found**2).sum(axis=1)
        if longest:
            rest = np.sqrt(np.maximum(0, 1 - squares))
        else:
            found, rest = found / np.sqrt(squares)[:, None], np.zeros(len(found))
        return pa.array([row.tobytes() for row in np.column_stack([found, rest]).astype(np.float16)], pa.binary())

    return code(vector)


def strongest(owner: np.ndarray, other: np.ndarray, score: np.ndarray, fresh: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """Each owner's ``most`` best links, best first; a link given twice counts once, and as known if one of them is."""
    order = np.lexsort((fresh, other, owner))
    owner, other, score, fresh = owner[order], other[order], score[order], fresh[order]
    once = np.concatenate([[True], (owner[1:] != owner[:-1]) | (other[1:] != other[:-1])]) if len(owner) else np.zeros(0, bool)
    owner, other, score, fresh = owner[once], other[once], score[once], fresh[once]
    order = np.lexsort((other, -score, owner))
    owner, other, score, fresh = owner[order], other[order], score[order], fresh[order]
    kept = np.arange(len(owner)) - np.searchsorted(owner, owner) < most
    return owner[kept], other[kept], score[kept], fresh[kept]


def _lists(owner: np.ndarray, other: np.ndarray, score: np.ndarray, fresh: np.ndarray) -> pa.RecordBatch:
    """Links sorted by owner as one row an owner."""
    nodes, starts = np.unique(owner, return_index=True)
    ends = pa.array(np.append(starts, len(owner)).astype(np.int32))
    columns = [pa.ListArray.from_arrays(ends, pa.array(values)) for values in (other, score.astype(np.float32), fresh)]
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), *columns], ["node", "others", "scores", "fresh"])


def _merged(lists: DataFrame, most: int) -> DataFrame:
    """One list a node from several, cut to the ``most`` best."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(1)
            rows = np.repeat(batch.column(0).to_numpy(), np.diff(parts.offsets.to_numpy()))
            own = parts.flatten()
            others, scores, fresh = (own.field(i) for i in range(3))
            lengths = np.array(own.field(0).value_lengths())
            values = [column.flatten().to_numpy(zero_copy_only=False) for column in (others, scores, fresh)]
            yield _lists(*strongest(np.repeat(rows, lengths), *values, most))

    parts = lists.groupBy("node").agg(F.collect_list(F.struct("others", "scores", "fresh")).alias("parts"))
    return parts.mapInArrow(merge, LISTS)


def _first_lists(nodes: DataFrame, pivots: list[tuple[int, bytes]], links: int) -> DataFrame:
    """The best links of each node within the cells it belongs to."""
    centres = _codes(pa.array([code for _, code in pivots])).T
    near = min(CELLS_PER_NODE, len(pivots))

    def cells(codes: pa.Array) -> np.ndarray:
        return np.argpartition(-(_codes(codes) @ centres), near - 1, axis=1)[:, :near]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(pivots), np.int64)
        for batch in batches:
            total += np.bincount(cells(batch.column(0)).ravel(), minlength=len(pivots))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(pivots))), pa.array(total)], ["cell", "rows"])

    sizes = dict(map(tuple, nodes.select("code").mapInArrow(count, "cell long, rows long").groupBy("cell").agg(F.sum("rows")).collect()))
    blocks = np.array([-(-sizes.get(cell, 0) // BLOCK_ROWS) or 1 for cell in range(len(pivots))])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = cells(batch.column(1)).ravel()
            row = np.repeat(np.arange(batch.num_rows), near)
            block = batch.column(2).to_numpy()[row] % blocks[cell]
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell), pa.array(block), batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row))], ["cell", "block", "node", "code"]
            )

    def compare(table: pa.Table) -> pa.Table:
        node, codes = table["node"].to_numpy(), _codes(table["code"].combine_chunks())
        most, found = min(links, len(node) - 1), []
        for at in range(0, len(node) if most else 0, 256):
            scores = codes[at : at + 256] @ codes.T
            rows = np.arange(len(scores))
            scores[rows, at + rows] = -np.inf
            best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
            found.append((np.repeat(node[at + rows], most), node[best].ravel(), np.take_along_axis(scores, best, 1).ravel()))
        owner, other, score = (np.concatenate(values) for values in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        order = np.argsort(owner, kind="stable")
        return pa.Table.from_batches([_lists(owner[order], other[order], score[order], np.ones(len(owner), bool))])

    rows = nodes.select("node", "code", F.pmod(F.xxhash64("node"), F.lit(2**31)).alias("deal"))
    dealt = rows.mapInArrow(deal, "cell long, block long, node long, code binary")
    return _merged(dealt.groupBy("cell", "block").applyInArrow(compare, LISTS), links)


def _with_codes(lists: DataFrame, nodes: DataFrame, links: int) -> DataFrame:
    """Per node its neighbours and itself: ``others: array<struct<other, fresh, least, code>>``. ``least`` is what a new link of the other must beat."""
    least = F.when(F.size("others") >= links, F.array_min("scores")).otherwise(F.lit(-2.0)).cast("float")
    sides = nodes.select("node", "code").join(lists.select("node", least.alias("least")), "node", "left")
    sides = sides.select(F.col("node").alias("other"), F.coalesce("least", F.lit(-2.0)).cast("float").alias("least"), "code")
    own = F.struct(F.col("node").alias("others"), F.lit(False).alias("fresh"))
    given = lists.select("node", F.inline(F.concat(F.arrays_zip("others", "fresh"), F.array(own))).alias("other", "fresh"))
    return given.join(sides, "other").groupBy("node").agg(F.collect_list(F.struct("other", "fresh", "least", "code")).alias("others"))


def _introduced(links: DataFrame) -> DataFrame:
    """Links between the neighbours of one node, where they are closer than what the two have."""

    def introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            other, fresh, least, codes = lists.flatten().flatten()
            other, fresh, least, codes = other.to_numpy(), fresh.to_numpy(zero_copy_only=False), least.to_numpy(), _codes(codes)
            found = []
            for start, end in zip(ends[:-1], ends[1:]):
                scores, new = codes[start:end] @ codes[start:end].T, fresh[start:end]
                np.fill_diagonal(scores, -np.inf)
                a, b = np.nonzero((scores > least[start:end, None]) & (new[:, None] | new))
                found.append((other[start + a], other[start + b], scores[a, b]))
            if found:
                owner, known, score = (np.concatenate(values) for values in zip(*found))
                yield _lists(*strongest(owner, known, score, np.ones(len(owner), bool), LINKS))

    return links.select("others").mapInArrow(introduce, LISTS)


def _both_ways(lists: DataFrame, nodes: DataFrame, links: int) -> DataFrame:
    """``node, others: array<struct<other, code>>`` with every node's links, and those that lead back to it from nodes it is close to."""
    ahead = _with_codes(lists, nodes, links).select("node", F.transform("others", lambda o: F.struct(o["other"], o["code"])).alias("others"))
    back = lists.select(F.col("node").alias("other"), F.explode(F.slice("others", 1, LINKS_BACK)).alias("node"))
    rows = back.groupBy("node").count().where(F.col("count") > ROW_LINKS).select("node", F.ceil(F.col("count") / ROW_LINKS).alias("rows"))
    part = F.pmod(F.xxhash64("other"), F.coalesce("rows", F.lit(1))).alias("part")
    placed = back.join(rows, "node", "left").select("node", "other", part).join(nodes.select(F.col("node").alias("other"), "code"), "other")
    return ahead.union(placed.groupBy("node", "part").agg(F.collect_list(F.struct("other", "code")).alias("others")).drop("part"))


def build_graph(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", copies: int = 21, links: int = LINKS, cell_rows: int = CELL_ROWS) -> Graph | None:
    """The neighbour graph of a table's usable vectors; None if there are none.

    Vectors that are NULL, zero, of an unusual length or hold NULL or non-finite
    entries take no part, nor do rows without an id. Of equal vectors the
    ``copies`` smallest ids are kept, which is all that a search for fewer can return.
    """
    usable = finite_vectors(rows.where(F.col(vec_id).isNotNull()), vector).where(F.exists(vector, lambda c: c != 0))
    given = usable.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector")).distinct()
    first = given.withColumn("copy", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("copy") <= copies)
    classes = _stored(first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("members")).withColumn("node", F.monotonically_increasing_id()), "vector-classes")
    square = F.aggregate("vector", F.lit(0.0), lambda total, c: total + c.cast("double") * c.cast("double"))
    count, longest, length = classes.agg(F.count("*"), F.max(F.sqrt(square)), F.max(F.size("vector"))).first()
    if not count:
        return None
    nodes = _stored(classes.withColumn("code", _coded(F.col("vector"), longest)), "vector-nodes")
    wanted = min(count // cell_rows, MOST_PIVOTS)
    wanted = wanted if wanted > CELLS_PER_NODE else 1
    pivots = [(row["node"], bytes(row["code"])) for row in nodes.select("node", "code").orderBy(F.xxhash64("node"), "node").limit(wanted).collect()]
    lists = _stored(_first_lists(nodes, pivots, links), "neighbours")
    for _ in range(DESCENTS):
        known = lists.withColumn("fresh", F.transform("fresh", lambda _: F.lit(False)))
        lists = _stored(_merged(known.union(_introduced(_with_codes(lists, nodes, links))), links), "neighbours")
    return Graph(nodes, _stored(_both_ways(lists, nodes, links), "neighbour-codes"), pivots, length)


def _entries(queries: DataFrame, pivots: list[tuple[int, bytes]]) -> DataFrame:
    """Where each query starts: its nearest pivots, and its own node if the table holds its vector."""
    names, centres = np.array([node for node, _ in pivots]), _codes(pa.array([code for _, code in pivots])).T
    most = min(FIRST_PIVOTS, len(pivots))

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query, codes, own = batch.column(0).to_numpy(), _codes(batch.column(1)), batch.column(2)
            scores = codes @ centres
            best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
            known = np.flatnonzero(own.is_valid().to_numpy(zero_copy_only=False))
            owner = np.concatenate([np.repeat(query, most), query[known]])
            other = np.concatenate([names[best].ravel(), own.drop_null().to_numpy()])
            score = np.concatenate([np.take_along_axis(scores, best, 1).ravel(), np.ones(len(known), np.float32)])
            yield _lists(*strongest(owner, other, score, np.ones(len(owner), bool), BEAM))

    return queries.select("query", "code", "own").mapInArrow(enter, LISTS)


def _visited(frontier: DataFrame, queries: DataFrame, links: DataFrame) -> DataFrame:
    """The neighbours of the nodes each query expands, where they are closer than the worst it keeps."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query, least, codes, lists = batch.column(0).to_numpy(), batch.column(1).to_numpy(), _codes(batch.column(2)), batch.column(3)
            row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            other, theirs = lists.flatten().flatten()
            score = np.einsum("ij,ij->i", codes[row], _codes(theirs))
            near = score > least[row]
            yield _lists(*strongest(query[row][near], other.to_numpy()[near], score[near], np.ones(near.sum(), bool), BEAM))

    asked = _stored(frontier.join(queries.select("query", "code"), "query"), "search-frontier")
    return asked.join(links, "node").select("query", "least", "code", "others").mapInArrow(visit, LISTS)


def _search(graph: Graph, queries: DataFrame) -> DataFrame:
    """Per query (``node``) the list of nodes its walk through the graph ends with."""
    beam = _stored(_entries(queries, graph.pivots), "search-beam")
    while True:
        least = F.when(F.size("others") >= BEAM, F.array_min("scores")).otherwise(F.lit(-2.0)).cast("float").alias("least")
        new = F.slice(F.filter(F.arrays_zip("others", "scores", "fresh"), lambda link: link["fresh"]), 1, EXPANDED)
        frontier = _stored(beam.select(F.col("node").alias("query"), least, F.inline(new).alias("node", "score", "fresh")), "search-steps")
        if frontier.isEmpty():
            return beam
        expanded = frontier.select(F.col("query").alias("node"), F.array("node").alias("others"), F.array("score").alias("scores"), F.array(F.lit(False)).alias("fresh"))
        visited = _visited(frontier.select("query", "least", "node"), queries, graph.links)
        beam = _stored(_merged(beam.union(expanded).union(visited), BEAM), "search-beam")


@F.arrow_udf(T.DoubleType())
def inner_product(one: pa.Array, other: pa.Array) -> pa.Array:
    """The inner product of two vectors in double precision."""
    return pa.array(np.einsum("ij,ij->i", as_matrix(one), as_matrix(other)) if len(one) else [], pa.float64())


def nearest(graph: Graph, rows: DataFrame, top: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For every row the ``top`` rows of the graph's table found nearest: ``query_id, rank, vec_id, score``.

    Rows with the query's own id are not among them. Ties go to the smaller id.
    Queries need not be in the table; unusable vectors have no result. ``top`` must be less than
    the ``copies`` that the graph was built with.
    """
    asked = finite_vectors(rows.where(F.col(vec_id).isNotNull()), vector, graph.length).where(F.exists(vector, lambda c: c != 0))
    asked = _stored(asked.select(F.col(vec_id).cast("long").alias("query_id"), F.col(vector).alias("asked")).distinct(), "search-rows")
    own = graph.nodes.select(F.col("vector").alias("asked"), F.col("node").alias("own"))
    distinct = asked.select("asked").distinct().join(own, "asked", "left").withColumn("query", F.monotonically_increasing_id())
    queries = _stored(distinct.withColumn("code", _coded(F.col("asked"), None)), "search-queries")
    found = _search(graph, queries).select(F.col("node").alias("query"), F.explode("others").alias("node"))
    scored = found.join(queries.select("query", "asked"), "query").join(graph.nodes.select("node", "vector", "members"), "node")
    scored = scored.select("query", "members", inner_product(F.col("asked"), F.col("vector")).alias("score"))
    hits = F.struct((-F.col("score")).alias("last"), F.col("member").alias("vec_id"), F.col("score"))
    best = scored.select("query", "score", F.explode("members").alias("member")).groupBy("query").agg(F.slice(F.sort_array(F.collect_list(hits)), 1, top + 1).alias("hits"))
    answers = _stored(best.join(queries.select("query", "asked"), "query").select("asked", "hits"), "search-answers")
    others = F.slice(F.filter("hits", lambda hit: hit["vec_id"] != F.col("query_id")), 1, top)
    ranked = asked.join(answers, "asked").select("query_id", F.posexplode(others).alias("at", "hit"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")
