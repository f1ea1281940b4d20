"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Compressed MinHash registers (see ``sketches``) are banded; documents that share
a band are candidates. Links are confirmed on whole shingle sets in two passes:

1. Every document of a band is compared with one of them, the hub. This joins
   almost all of a group of copies with a number of comparisons in proportion to
   its size.
2. Bands whose documents are still in different components are joined in full, so
   that no link is lost. Links found there connect components at once, so there are
   never more of them than documents.

Documents with the same shingle set are one node throughout. Hot bands and large
components are compared in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.jaccard_join import Region
from ledgerlake.llm.sketches import band_keys, estimated_jaccard, least_estimate, registers, rows_per_band, shingle_sets
from ledgerlake.llm.tables import stored
from ledgerlake.llm.words import mix64, text_batches

BLOCK_NODES = 2_000  # nodes of a band compared with as many others at a time
BLOCK_SHINGLES = 1 << 20  # shingles on either side of a block that confirms links


def _digest(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for a set, as two signed integers."""
    return tuple(np.array([shingles.sum(), mix64(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum()], np.uint64).view(np.int64).tolist())


def sketch_table(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, the set's digest (h1, h2) and its registers, stored once; no digest without words."""

    def run(batches):
        for batch in text_batches(batches):
            rows = []
            for found in shingle_sets(batch.column("text"), size):
                rows.append((len(found), *_digest(found), registers(found).tobytes()) if len(found) else (0, None, None, None))
            columns = list(zip(*rows)) or [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", "n_shingles", "h1", "h2", "registers"])

    found = docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, h1 long, h2 long, registers binary")
    return stored(found, "sketches")


def _bands(nodes: DataFrame, per_band: int) -> DataFrame:
    """A row for each band of each node."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                keys = band_keys(np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16).reshape(batch.num_rows, -1), per_band)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64).ravel()), pa.array(np.repeat(batch.column("node").to_numpy(), keys.shape[1]))], ["band", "node"])

    return nodes.select("node", "registers").mapInArrow(run, "band long, node long")


def _similar_pairs(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose registers allow for the similarity."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(x).to_pylist()), np.uint16).reshape(batch.num_rows, -1) for x in ("left", "right"))
                fits = estimated_jaccard(left, right) >= least_estimate(percent / 100, batch.column("size").to_numpy())
                yield batch.select(["a", "b"]).filter(pa.array(fits))

    left = nodes.select(F.col("node").alias("a"), F.col("registers").alias("left"), F.col("n_shingles").alias("m"))
    right = nodes.select(F.col("node").alias("b"), F.col("registers").alias("right"), F.col("n_shingles").alias("n"))
    smaller, larger = F.least("m", "n"), F.greatest("m", "n")
    joined = pairs.join(left, "a").join(right, "b").where(100 * smaller >= percent * larger)
    return joined.select("a", "b", "left", "right", larger.alias("size")).mapInArrow(run, "a long, b long")


def _cross_links(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between components, from blocks of bands: no more for each than connect its components."""
    found: list[tuple[int, int]] = []
    for _, block in rows.groupby(["band", "i", "j"], sort=False):
        found += Region([np.frombuffer(x, np.uint64) for x in block["shingles"]], block["root"].to_numpy(), percent).join()
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64").drop_duplicates()


def linked(probe: np.ndarray, values: np.ndarray, owners: np.ndarray, sizes: np.ndarray, percent: int) -> bool:
    """Whether a set has the similarity with any of those whose shingles, sorted, are ``values`` (with the index of their set)."""
    low, high = np.searchsorted(values, probe), np.searchsorted(values, probe, side="right")
    times = high - low
    at = np.repeat(low - np.concatenate(([0], np.cumsum(times)[:-1])), times) + np.arange(times.sum())
    shared = np.bincount(owners[at], minlength=len(sizes))
    return bool((100 * shared >= percent * (len(probe) + sizes - shared)).any())


def _confirm_blocks(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    found = set()
    for (hub, _, _), block in rows.groupby(["hub", "i", "j"], sort=False):
        members, probes = block[block["root"] == hub], block[block["root"] != hub]
        if not len(members) or not len(probes):
            continue
        sets = [np.frombuffer(x, np.uint64) for x in members["shingles"]]
        sizes = np.array([len(x) for x in sets])
        values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(values, kind="stable")
        values, owners = values[order], owners[order]
        for root, shingles in zip(probes["root"], probes["shingles"]):
            if (root, hub) not in found and linked(np.frombuffer(shingles, np.uint64), values, owners, sizes, percent):
                found.add((root, hub))
    return pd.DataFrame(sorted(found), columns=["a", "b"], dtype="int64")


def _confirmed(pairs: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of components (a, b) of which any two members (root, node, n_shingles) are linked."""
    weight = members.groupBy("root").agg(F.sum("n_shingles").alias("weight"))
    weighed = pairs.join(weight.toDF("a", "wa"), "a").join(weight.toDF("b", "wb"), "b")
    swap = (F.col("wa") > F.col("wb")) | ((F.col("wa") == F.col("wb")) & (F.col("a") > F.col("b")))
    # The heavier component is the hub; what is compared with it and the hub itself are cut into blocks.
    pairs = stored(
        weighed.select(
            F.when(swap, F.col("b")).otherwise(F.col("a")).alias("probe"), F.when(swap, F.col("a")).otherwise(F.col("b")).alias("hub"), F.least("wa", "wb").alias("light"), F.greatest("wa", "wb").alias("heavy")
        ),
        "component-pairs",
    )
    blocks = pairs.groupBy("hub").agg(
        F.ceil(F.max("heavy") / BLOCK_SHINGLES).cast("int").alias("hub_blocks"), F.ceil(F.sum("light") / BLOCK_SHINGLES).cast("int").alias("probe_blocks")
    )
    deal = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    node = members.select("root", "node")
    hubs = blocks.join(node, blocks["hub"] == node["root"]).withColumn("i", deal("hub_blocks")).withColumn("j", every("probe_blocks"))
    probes = pairs.select("hub", F.col("probe").alias("root")).join(node, "root").join(blocks, "hub").withColumn("j", deal("probe_blocks")).withColumn("i", every("hub_blocks"))
    columns = ["hub", "i", "j", "root", "node"]
    rows = hubs.select(columns).unionByName(probes.select(columns)).join(sets, "node").drop("node")
    weights = blocks.agg(F.sum(F.col("hub_blocks") * F.col("probe_blocks")), F.count("*")).first()
    total = pairs.agg(F.sum("light") + F.sum("heavy")).first()[0] or 0
    groups = max(1, int(total // BLOCK_SHINGLES), (weights[0] or 0) - weights[1])
    group = F.pmod(F.xxhash64("hub", "i", "j"), F.lit(groups)).alias("group")
    return rows.groupBy(group).applyInPandas(lambda x: _confirm_blocks(x, percent), "a long, b long").distinct()


def _whole_sets(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """The shingle sets of nodes, from the text of one document of each."""

    def run(batches):
        for batch in text_batches(batches):
            h1, h2 = batch.column("h1").to_pylist(), batch.column("h2").to_pylist()
            found = [(k, x.tobytes()) for k, x in enumerate(shingle_sets(batch.column("text"), size)) if len(x) and _digest(x) == (h1[k], h2[k])]
            yield pa.RecordBatch.from_arrays([batch.column("node").take(pa.array([k for k, _ in found], pa.int64())), pa.array([x for _, x in found], pa.binary())], ["node", "shingles"])

    wanted = nodes.select("node", "h1", "h2", F.col("doc_id").alias("of"))
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("of")))
    # A doc_id may repeat: of its texts only those with the node's set count, and one of them is enough.
    found = texts.select("node", "h1", "h2", "text").mapInArrow(run, "node long, shingles binary")
    return stored(found.groupBy("node").agg(F.first("shingles").alias("shingles")), "shingle-sets")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with the component of its near-duplicates.

    Documents are linked if 100 * shared >= percent * united distinct shingles of
    ``shingle_words`` words (A-Z in lower case). A text with fewer words has its
    whole sequence as one shingle; one without words, or null, is linked with
    nothing. A component's id is its smallest doc_id. Repeated rows are in one
    component, and an empty table gives no rows. Columns: doc_id, n_shingles,
    component_id, kept (whether the document gives the component its id).
    """
    sketches = sketch_table(docs, shingle_words)
    nodes = sketches.where(F.col("h1").isNotNull()).groupBy("h1", "h2").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")
    )
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "distinct-sets")
    bands = stored(_bands(nodes, rows_per_band(percent / 100)), "bands")
    hubs = bands.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("members")).where("members > 1")
    mates = stored(bands.join(hubs, "band"), "band-mates")
    close = stored(_similar_pairs(mates.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct(), nodes, percent), "candidate-pairs")

    in_band = nodes.join(mates.where("members > 2").select("node").union(close.select("a")).union(close.select("b")).distinct(), "node", "left_semi")
    sets = _whole_sets(docs, in_band, shingle_words)
    alone = nodes.select(F.col("node").alias("root"), "node", "n_shingles")
    first = connected_components(_confirmed(close, alone, sets, percent))

    parts = stored(nodes.select("node", "n_shingles").join(first, "node", "left").withColumn("root", F.coalesce("root", "node")), "first-components")
    rows = mates.where("members > 2").join(parts, "node")
    mixed = rows.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.sum("n_shingles").alias("weight")).where("low != high").select("band", "weight")
    blocks = F.greatest(F.ceil(F.col("members") / BLOCK_NODES), F.ceil(F.col("weight") / BLOCK_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    rows = rows.join(mixed, "band").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    rows = stored(rows.select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "root", "node", "n_shingles"), "mixed-bands")
    groups = int(4 * (rows.agg(F.sum("n_shingles")).first()[0] or 0) // BLOCK_SHINGLES) + 1
    group = F.pmod(F.xxhash64("band", "i", "j"), F.lit(groups)).alias("group")
    cross = rows.join(sets, "node").select("band", "i", "j", "root", "shingles").groupBy(group).applyInPandas(lambda x: _cross_links(x, percent), "a long, b long")
    second = connected_components(cross)

    merged = parts.select("node", F.col("root").alias("part")).join(second.withColumnRenamed("node", "part"), "part", "left")
    final = nodes.select("node", "h1", "h2", "doc_id").join(merged.select("node", F.coalesce("root", "part").alias("root")), "node")
    names = final.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = final.join(names, "root").select("h1", "h2", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return sketches.select("doc_id", "n_shingles", "h1", "h2").join(named, ["h1", "h2"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents that give their component its id, with all their columns; a doc_id with several texts stays if one of them does.

    Null and empty texts, and those without words, are near nothing and stay; all
    rows of a doc_id share their fate; an empty table stays empty.
    """
    found = near_duplicates(docs, shingle_words, percent)
    dropped = found.groupBy(F.col("doc_id").alias("dropped_id")).agg(F.bool_or("kept").alias("stays")).where("not stays").select("dropped_id")
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["dropped_id"]), "left_anti")  # docs may have any column names
