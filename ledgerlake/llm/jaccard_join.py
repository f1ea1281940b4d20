"""An exact similarity join of documents by the Jaccard distance of their word shingles.

The distance (1 - shared / united shingles) is a metric, so what two documents are
apart from a third, the pivot, bounds what they are apart from each other.

1. Shingle sets are cut into parts, so many that two linked documents share one of
   their rarest parts. Of the documents that hold such a part the first is the pivot;
   those that share a pivot are a region.
2. Every document is compared with its pivots, except where two documents alone
   share a part and differ too much by a few bits kept of each. This links most
   copies, and gives each document its distance from the centre of its regions.
3. Regions that still hold several components are cut into rings as wide as the
   largest distance of a link. Linked documents lie in one ring or in neighbouring
   ones, so each ring is joined with the documents at its outer boundary.
4. A ring is joined recursively: further pivots divide it into Voronoi cells, and
   the triangle inequality says which documents around a cell have to be compared
   with it. Small cells, and those that no pivot divides, are compared in full.

Only documents of different components are compared in steps 3 and 4. Documents
with the same shingles are one node throughout.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.sketches import shingle_sets
from ledgerlake.llm.tables import stored, stored_by
from ledgerlake.llm.words import mix64, text_batches

BUCKET_BITS = 20  # shingles are counted in this many bits' worth of buckets: a table of fixed size
SLICES = 32  # parts in which those counts are added up
BLOCK_SHINGLES = 1 << 18  # of the documents on either side of a comparison
GROUP_SHINGLES = 1 << 20  # of the blocks that are compared together, sets that several of them hold counted each time
PIVOTS = 8  # that divide a ring, and each of its cells in turn
LEAF = 24  # documents that are compared in full
_SLACK = 1e-9  # more than the rounding of a distance

_SETS = "doc_id long, n_shingles long, h1 long, h2 long, parity binary, slice int, counts binary"


def set_digest(shingles: np.ndarray) -> list[int]:
    """128 bits that stand for a set of hashes, as two signed integers."""
    return np.array([mix64(shingles).sum(), mix64(shingles + np.uint64(0x632BE59BD9B4E019)).sum()], np.uint64).view(np.int64).tolist()


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """For each of a power of 2 of buckets, at least as many as shingles, whether it holds an odd number of them.

    Two sets differ in at least as many shingles as such bits.
    """
    buckets = 1 << max(6, int(len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little")


def may_be_linked(left: np.ndarray, right: np.ndarray, total: int, percent: int) -> bool:
    """Whether two sets with these parity bits and ``total`` shingles may have the similarity; never False for linked ones."""
    width = min(len(left), len(right))
    differing = np.bitwise_xor.reduce(left.reshape(-1, width)) ^ np.bitwise_xor.reduce(right.reshape(-1, width))
    # With d different shingles the similarity is (total - d) / (total + d).
    return int(np.bitwise_count(differing).sum()) * (100 + percent) <= (100 - percent) * total


def document_sets(docs: DataFrame, size: int) -> tuple[DataFrame, np.ndarray]:
    """Each document's number of shingles, their digest and parity bits (none without words), and how common the shingles of each bucket are.

    The second is a level per bucket: 0 up to twice the average, then one more for
    each doubling.
    """

    def run(batches):
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.binary()]
        table = lambda columns: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [x.split()[0] for x in _SETS.split(", ")])
        for batch in text_batches(batches):
            rows = []
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text"), size)):
                np.add.at(counts, (found >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), 1)
                known = (*set_digest(found), parity_bits(found).tobytes()) if len(found) else (None, None, None)
                rows.append((doc_id, len(found), *known, None, None))
            yield table(list(zip(*rows)))
        if counts.any():
            none = [None] * SLICES
            yield table([none, none, none, none, none, range(SLICES), [x.tobytes() for x in np.split(counts, SLICES)]])

    found = stored(docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, _SETS), "document-sets")
    add = lambda rows: pd.DataFrame({"slice": rows["slice"].iloc[:1], "counts": [sum(np.frombuffer(x, np.int64) for x in rows["counts"]).tobytes()]})
    sums = found.where("slice is not null").select("slice", "counts").groupBy("slice").applyInPandas(add, "slice int, counts binary").collect()
    counts = np.frombuffer(b"".join(x for _, x in sorted(sums)), np.int64) if sums else np.zeros(1 << BUCKET_BITS, np.int64)
    return found.where("slice is null").drop("slice", "counts"), np.ceil(np.log2(np.maximum(counts / max(2 * counts.mean(), 1), 1))).astype(np.uint8)


def most_different(size: int, other: int, percent: int) -> int:
    """In how many shingles two linked sets of these sizes may differ."""
    return (100 - percent) * (size + other) // (100 + percent)


def rarest_parts(shingles: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """Keys for the rarest parts of a set, of which any linked set has one as well.

    The hashes' range is cut into more parts than linked sets may have different
    shingles, so that some parts of theirs are equal. How many parts there are goes
    by the smaller set's size up to the next power of 2. A part of several shingles
    is hardly ever shared by chance, however many documents there are.
    """
    size, found = len(shingles), []
    mixed = mix64(shingles)
    for bits in range((-(-percent * size // 100)).bit_length(), size.bit_length() + 1):
        largest = (1 << bits) - 1  # of the smaller sets
        differing = most_different(largest, 100 * largest // percent, percent)
        parts = differing + 1 + max(differing // 3, min(4, 4 * differing))
        part = ((shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(part, prepend=-1))
        content, level = np.zeros(parts, np.uint64), np.full(parts, 255, np.uint8)  # an empty part is the most common one
        content[part[first]] = np.add.reduceat(mixed, first)
        level[part[first]] = np.minimum.reduceat(levels[(shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)], first)
        keys = mix64(content + mix64(np.arange(parts, dtype=np.uint64) + np.uint64(bits << 32)))
        # Linked sets differ in so many parts at most; of the others the rarest is among the first of both.
        most = most_different(size, largest if bits < size.bit_length() else 100 * size // percent, percent)
        found.append(keys[np.lexsort((keys, -np.bincount(part, minlength=parts), level))[: most + 1]])
    return np.concatenate(found)


def rare_parts(docs: DataFrame, nodes: DataFrame, levels: np.ndarray, size: int, percent: int) -> DataFrame:
    """A row for each of a node's rarest parts."""

    def run(batches):
        for batch in text_batches(batches):
            sets = [x for x in shingle_sets(batch.column("text"), size) if len(x)]
            h1, h2 = zip(*map(set_digest, sets)) if sets else ((), ())
            rarest = [rarest_parts(x, levels, percent).view(np.int64) for x in sets]
            yield pa.RecordBatch.from_arrays([pa.array(h1, pa.int64()), pa.array(h2, pa.int64()), pa.array(rarest, pa.list_(pa.int64()))], ["h1", "h2", "rarest"])

    found = docs.select("text").mapInArrow(run, "h1 long, h2 long, rarest array<long>").groupBy("h1", "h2").agg(F.first("rarest").alias("rarest"))
    return stored(found.join(nodes.select("h1", "h2", "node"), ["h1", "h2"]).select("node", F.explode("rarest").alias("part")), "rare-parts")


def whole_sets(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """The shingles of each node (``owner``), from the text of one document that has its set, bucketed by ``place``."""

    def run(batches):
        for batch in text_batches(batches):
            place, h1, h2, node = (batch.column(x).to_pylist() for x in ("place", "h1", "h2", "node"))
            # A doc_id may have other texts as well.
            found = [(place[k], node[k], x.tobytes()) for k, x in enumerate(shingle_sets(batch.column("text"), size)) if len(x) and set_digest(x) == [h1[k], h2[k]]]
            columns = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.binary()))], ["place", "owner", "shingles"])

    texts = docs.select(_place(F.col("doc_id").cast("long")), "text").join(nodes.select("node", "h1", "h2", _place(F.col("doc_id"))), "place")
    # Rows may repeat; those of one place are together already, so this moves nothing, nor does storing them by place.
    texts = texts.withColumn("digest", F.xxhash64("text")).dropDuplicates(["place", "node", "digest"])
    return stored_by(texts.select("place", "node", "h1", "h2", "text").mapInArrow(run, "place long, owner long, shingles binary"), "place", "shingle-sets")


def _place(doc_id: Column) -> Column:
    return F.coalesce(doc_id, F.lit(0)).alias("place")


def _with_sets(rows: DataFrame, node: str, name: str, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """``rows`` with the shingles of a column's nodes, which stay where they are stored."""
    placed = rows.join(nodes.select(F.col("node").alias(node), _place(F.col("doc_id"))), node)
    # An equality would be a second key of the join, by which the sets aren't stored.
    same = (F.col("owner") >= F.col(node)) & (F.col("owner") <= F.col(node))
    return placed.join(sets.withColumnRenamed("shingles", name), "place").where(same).drop("place", "owner")


def _in_rounds(rows: DataFrame, key: Column, nodes: DataFrame, run: Callable[[DataFrame], DataFrame], purpose: str) -> DataFrame:
    """What ``run`` makes of all rows, in so many rounds that each moves about as many shingles as the nodes have once.

    Rows with the same ``key``, a whole number, are in the same round.
    """
    weigh = lambda table: table.agg(F.sum("n_shingles")).first()[0] or 0
    rounds = int(-(-weigh(rows.join(nodes.select("node", "n_shingles"), "node")) // max(1, weigh(nodes)))) or 1
    tables = [stored(run(rows.where(F.pmod(key, F.lit(rounds)) == k)), purpose) for k in range(rounds)]
    return reduce(DataFrame.unionByName, tables)


def _possible_links(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs of a node and a pivot that may be linked by their parity bits, and those that are ``crowded``."""

    def run(batches):
        for batch in batches:
            bits = lambda name: (np.frombuffer(x.as_buffer(), np.uint8) for x in batch.column(name))
            columns = zip(batch.column("crowded").to_pylist(), bits("left"), bits("right"), batch.column("total").to_pylist())
            yield batch.select(["pivot", "node", "crowded"]).filter(pa.array([crowded or may_be_linked(a, b, n, percent) for crowded, a, b, n in columns], pa.bool_()))

    left = nodes.select("node", F.col("parity").alias("left"), F.col("n_shingles").alias("m"))
    right = nodes.select(F.col("node").alias("pivot"), F.col("parity").alias("right"), F.col("n_shingles").alias("n"))
    joined = pairs.join(left, "node").join(right, "pivot").where(F.col("crowded") | (100 * F.least("m", "n") >= percent * F.greatest("m", "n")))
    return joined.select("pivot", "node", "crowded", "left", "right", (F.col("m") + F.col("n")).alias("total")).mapInArrow(run, "pivot long, node long, crowded boolean")


def _to_pivots(members: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """For each member of a region its distance from the pivot, and whether it is linked with it."""

    def run(batches):
        for batch in batches:
            found = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                a, b = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                shared = len(a) + len(b) - len(np.union1d(a, b))
                found.append((1 - shared / (len(a) + len(b) - shared), 100 * shared >= percent * (len(a) + len(b) - shared)))
            distance, linked = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("pivot"), batch.column("node"), pa.array(distance, pa.float64()), pa.array(linked, pa.bool_())], ["pivot", "node", "distance", "linked"])

    def compare(pairs: DataFrame) -> DataFrame:
        joined = _with_sets(_with_sets(pairs, "node", "left", nodes, sets), "pivot", "right", nodes, sets)
        return joined.select("pivot", "node", "left", "right").mapInArrow(run, "pivot long, node long, distance double, linked boolean")

    return _in_rounds(members.select("pivot", "node"), F.xxhash64("pivot", "node"), nodes, compare, "pivot-distances")


class Region:
    """Sets of shingles with the component of each, which grow together as links are found."""

    def __init__(self, sets: list[np.ndarray], parts: np.ndarray, percent: int):
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(x) for x in sets])
        self.names, self.part = np.unique(parts, return_inverse=True)
        self.links: list[tuple[int, int]] = []

    def shared(self, rows: np.ndarray, probes: np.ndarray):
        """For each probe, how many shingles each of the rows shares with it."""
        values, owners = np.concatenate([self.sets[i] for i in rows]), np.repeat(np.arange(len(rows)), self.sizes[rows])
        order = np.argsort(values, kind="stable")
        values, owners = values[order], owners[order]
        for i in probes:
            low, high = np.searchsorted(values, self.sets[i]), np.searchsorted(values, self.sets[i], side="right")
            n = high - low
            yield i, np.bincount(owners[np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())], minlength=len(rows))

    def compare(self, rows: np.ndarray) -> None:
        """Find the links between all of these rows."""
        most = np.bincount(self.part[rows]).argmax()
        for i, shared in self.shared(rows, rows[self.part[rows] != most]):  # links within the largest component are no news
            near = rows[100 * shared >= self.percent * (self.sizes[rows] + self.sizes[i] - shared)]
            for other in np.unique(self.part[near]):
                if other != self.part[i]:
                    self.links.append((int(self.names[self.part[i]]), int(self.names[other])))
                    self.part[self.part == other] = self.part[i]

    def join(self) -> list[tuple[int, int]]:
        """Links that connect all components of which any two sets are linked."""
        reach = 2 * (1 - self.percent / 100) + _SLACK
        todo = [np.arange(len(self.sets))]
        while todo:
            rows = todo.pop()
            if len(np.unique(self.part[rows])) < 2:
                continue
            if len(rows) > LEAF:
                pivots = rows[np.linspace(0, len(rows) - 1, PIVOTS).astype(int)]
                distances = np.stack([1 - shared / (self.sizes[rows] + self.sizes[i] - shared) for i, shared in self.shared(rows, pivots)], axis=1)
                # A document may be linked with one of a cell only if it isn't much nearer to its own pivot.
                around = distances <= distances.min(1, keepdims=True) + reach
                cells = np.unique(distances.argmin(1))
                if around[:, cells].sum(0).max() <= 0.8 * len(rows):
                    todo += [rows[around[:, k]] for k in cells]
                    continue
            self.compare(rows)
        return self.links


def _join_blocks(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    sets, roots = [np.frombuffer(x, np.uint64) for x in rows["shingles"]], rows["root"].to_numpy()
    blocks, members = np.concatenate(rows["blocks"].to_numpy()), np.repeat(np.arange(len(rows)), rows["blocks"].map(len))
    order = np.argsort(blocks, kind="stable")
    found: list[tuple[int, int]] = []
    for block in np.split(members[order], np.flatnonzero(np.diff(blocks[order])) + 1):
        found += Region([sets[k] for k in block], roots[block], percent).join()
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64").drop_duplicates()


def _join_regions(places: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components (a, b), from the regions' members: pivot, node, distance, root, n_shingles."""
    ring = F.floor(F.col("distance") / (1 - percent / 100) + _SLACK).cast("int")
    # Each ring also gets the members of the next one.
    rows = places.withColumn("own", ring).withColumn("ring", F.explode(F.array("own", F.col("own") - 1))).where("ring >= 0")
    weights = rows.groupBy("pivot", "ring", "root").agg(F.sum("n_shingles").alias("weight"))
    sizes = weights.groupBy("pivot", "ring").agg(F.max(F.struct("weight", "root")).alias("main"), F.sum("weight").alias("total"), F.count("*").alias("parts")).where("parts > 1")
    blocks = lambda weight: F.ceil(weight / BLOCK_SHINGLES).cast("int")
    sizes = sizes.select("pivot", "ring", F.col("main.root").alias("main"), blocks(F.col("main.weight")).alias("main_blocks"), blocks(F.col("total") - F.col("main.weight")).alias("blocks"))
    rows = stored(rows.join(sizes, ["pivot", "ring"]), "open-regions")
    # The largest component isn't compared with itself: each of its blocks (i < 0) meets those of the others, which also meet each other.
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    mains = rows.where("root = main").withColumn("i", -1 - own("main_blocks")).withColumn("j", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    others = rows.where("root != main").withColumn("own", own("blocks")).withColumn("with", F.explode(F.sequence(-F.col("main_blocks"), F.col("blocks") - 1)))
    others = others.withColumn("i", F.least("own", "with")).withColumn("j", F.greatest("own", "with"))
    dealt = [x.select("main", F.xxhash64("pivot", "ring", "i", "j").alias("block"), "node", "root", "n_shingles") for x in (mains, others)]
    dealt = stored(dealt[0].unionByName(dealt[1]), "dealt-regions")
    # Regions around the same component have most of their members in common, so a group takes as many of them as it can hold, and each set once.
    around = dealt.groupBy("main").agg(F.sum("n_shingles").alias("weight"))
    total = around.agg(F.sum("weight")).first()[0] or 0
    share = F.pmod(F.col("block"), F.ceil(F.col("weight") / GROUP_SHINGLES))
    group = F.pmod(F.xxhash64("main", share), F.lit(int(4 * total // BLOCK_SHINGLES + 1)))
    members = dealt.join(around, "main").groupBy(group.alias("group"), "node").agg(F.first("root").alias("root"), F.collect_list("block").alias("blocks"))
    join = lambda rows: _with_sets(rows, "node", "shingles", nodes, sets).groupBy("group").applyInPandas(lambda x: _join_blocks(x, percent), "a long, b long")
    return _in_rounds(stored(members, "grouped-regions"), F.xxhash64("group"), nodes, join, "links-in-regions").distinct()


def jaccard_components(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with the component of documents that links connect.

    Documents are linked if 100 * shared >= percent * united distinct shingles of
    ``shingle_words`` words (A-Z in lower case). A text with fewer words has its
    whole sequence as one shingle; one without words, or null, is linked with
    nothing. A component's id is its smallest doc_id. Repeated rows are in one
    component; an empty table gives no rows. Columns: doc_id, n_shingles and
    component_id.
    """
    documents, levels = document_sets(docs, shingle_words)
    nodes = documents.where("h1 is not null").groupBy("h1", "h2").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("parity").alias("parity"))
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "distinct-sets")

    keys = rare_parts(docs, nodes, levels, shingle_words, percent)
    holders = Window.partitionBy("part")  # so the keys move once; a join with their pivots would move them again
    shared = keys.select("node", F.min("node").over(holders).alias("pivot"), F.count("*").over(holders).alias("nodes"))
    pairs = shared.where("nodes > 1 and node != pivot").groupBy("pivot", "node").agg(F.max(F.col("nodes") > 2).alias("crowded"))
    # Where only two share a part, nobody else needs to know how far apart they are.
    members = stored(_possible_links(pairs, nodes, percent), "regions")
    inside = stored(nodes.join(members.select("node").union(members.select("pivot")).distinct(), "node", "left_semi").drop("parity"), "nodes-in-regions")
    sets = whole_sets(docs, inside, shingle_words)
    distances = _to_pivots(members, inside, sets, percent)
    first = connected_components(distances.where("linked").select(F.col("node").alias("a"), F.col("pivot").alias("b")))

    parts = stored(nodes.select("node", "n_shingles").join(first, "node", "left").withColumn("root", F.coalesce("root", "node")), "first-components")
    crowded = members.where("crowded").select("pivot", "node")
    places = stored(distances.select("pivot", "node", "distance").join(crowded, ["pivot", "node"]).join(parts, "node"), "places-in-regions")  # without the pivots, which have been compared with all
    second = connected_components(_join_regions(places, inside, sets, percent))

    merged = parts.select("node", F.col("root").alias("part")).join(second.withColumnRenamed("node", "part"), "part", "left")
    final = nodes.select("node", "h1", "h2", "doc_id").join(merged.select("node", F.coalesce("root", "part").alias("root")), "node")
    names = final.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = final.join(names, "root").select("h1", "h2", "component_id")
    return documents.join(named, ["h1", "h2"], "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
