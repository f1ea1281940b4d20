"""Exact deduplication through a minimal perfect hash over known digests.

The distinct digests of a history are dealt to shards. Each shard places its
digests without collisions in a cascade of bit arrays: a digest that is alone
at its position stays there, the others go on to the next, smaller array. The
rank of a digest's bit is its slot, and the slots hold the full digest, the
locator of the row that stays and the size of the group. A lookup compares all
32 bytes, so a text that is not in the history can't pass for a member.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored
from ledgerlake.llm.words import mix64

KEYS_PER_SHARD = 20_000  # bounds an index row to about 1 MB
ROWS_PER_LOOKUP = 50_000  # documents that look themselves up in one group
_INDEX = "shard long, levels array<binary>, digests binary, locators binary, sizes binary"
_FOUND = "doc_id long, row long, digest binary, keep_id long, keep_row long, group_size long"


def _words(digests: np.ndarray) -> np.ndarray:
    return digests.view("<u8").reshape(-1, 4)


def _positions(words: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mix64(words[:, 1] ^ mix64(words[:, 2] + seed)) % np.uint64(size)).astype(np.int64)


def build_levels(digests: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Bit arrays that give each distinct 32-byte digest a position of its own, and each digest's slot."""
    words, slots = _words(digests), np.empty(len(digests), np.int64)
    left, levels, base = np.arange(len(digests)), [], 0
    while len(left):
        size = 8 * (len(left) // 4 + 1)
        at = _positions(words[left], len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        placed = alone[at]
        slots[left[placed]] = base + np.cumsum(alone)[at[placed]] - 1
        base += int(alone.sum())
        levels.append(alone)
        left = left[~placed]
    return levels, slots


def find_slots(levels: list[np.ndarray], digests: np.ndarray) -> np.ndarray:
    """The slot that each digest would have; -1 where no array has its bit. The slot's digest must still be compared."""
    words, slots = _words(digests), np.full(len(digests), -1, np.int64)
    left, base = np.arange(len(digests)), 0
    for k, bits in enumerate(levels):
        at = _positions(words[left], k, len(bits))
        hit = bits[at]
        rank = np.cumsum(bits)
        slots[left[hit]] = base + rank[at[hit]] - 1
        base += int(rank[-1])
        left = left[~hit]
    return slots


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    digests = np.frombuffer(b"".join(rows["digest"]), np.uint8).reshape(-1, 32)
    levels, slots = build_levels(digests)
    order = np.argsort(slots)
    # A locator is a doc_id and whether there is one, and the row's number.
    ids = rows["keep_id"]
    locators = np.stack([ids.fillna(0).astype("int64"), ids.notna().astype("int64"), rows["keep_row"]], 1).astype("<i8")
    return pd.DataFrame(
        {
            "shard": [rows["shard"].iloc[0]],
            "levels": [[np.packbits(x).tobytes() for x in levels]],
            "digests": [digests[order].tobytes()],
            "locators": [locators[order].tobytes()],
            "sizes": [rows["group_size"].to_numpy("<i8")[order].tobytes()],
        }
    )


def _look_up(rows: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    found = rows[["doc_id", "row", "digest"]].assign(keep_id=None, keep_row=None, group_size=None)
    if len(rows) and len(index):
        x = index.iloc[0]
        known = np.frombuffer(x["digests"], np.uint8).reshape(-1, 32)
        locators = np.frombuffer(x["locators"], "<i8").reshape(-1, 3)
        wanted = np.frombuffer(b"".join(rows["digest"]), np.uint8).reshape(-1, 32)
        slots = find_slots([np.unpackbits(np.frombuffer(b, np.uint8)).astype(bool) for b in x["levels"]], wanted)
        member = (slots >= 0) & (known[slots] == wanted).all(1)
        at = locators[slots]
        found["keep_id"] = pd.array(at[:, 0], "Int64")
        found["keep_row"] = pd.array(at[:, 2], "Int64")
        found["group_size"] = pd.array(np.frombuffer(x["sizes"], "<i8")[slots], "Int64")
        found.loc[~member | (at[:, 1] == 0), "keep_id"] = pd.NA
        found.loc[~member, ["keep_row", "group_size"]] = pd.NA
    for name in ("doc_id", "keep_id", "keep_row", "group_size"):
        found[name] = found[name].astype("Int64")
    return found


def _groups(digests: DataFrame) -> DataFrame:
    """One row for each digest: the locator of its largest doc_id, and its number of rows."""
    last = F.max(F.struct("doc_id", "row"))
    return digests.groupBy("digest").agg(last.alias("last"), F.count("*").alias("group_size")).select(
        "digest", F.col("last.doc_id").alias("keep_id"), F.col("last.row").alias("keep_row"), "group_size"
    )


def digest_table(docs: DataFrame) -> DataFrame:
    """doc_id, a number for each row and the SHA-256 of its whole text (null counts as empty), stored once."""
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), digest.alias("digest")), "digests")


def _shard(shards: int):
    return F.pmod(F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("long"), F.lit(shards))


def build_index(digests: DataFrame) -> DataFrame:
    """The sharded index over the distinct digests of a history (columns of ``digest_table``)."""
    groups = stored(_groups(digests), "digest-groups")
    shards = -(-groups.count() // KEYS_PER_SHARD) or 1
    return stored(groups.withColumn("shard", _shard(shards)).groupBy("shard").applyInPandas(_build, _INDEX), "digest-index")


def look_up(digests: DataFrame, index: DataFrame) -> DataFrame:
    """Each row with the locator and group size that the index holds for its digest, or nulls.

    A digest may belong to a third of all rows, so the rows of a shard are dealt
    to as many groups as their number asks for, and each gets the shard's index.
    """
    shards = index.count() and index.agg(F.max("shard")).first()[0] + 1 or 1
    rows = digests.withColumn("shard", _shard(shards))
    parts = rows.groupBy("shard").agg(F.ceil(F.count("*") / ROWS_PER_LOOKUP).cast("int").alias("parts"))
    rows = rows.join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts")).cast("int")).drop("parts")
    copies = index.join(parts, "shard").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    return rows.groupBy("shard", "part").cogroup(copies.groupBy("shard", "part")).applyInPandas(lambda left, right: _look_up(left, right), _FOUND)


def exact_duplicates(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """One row per document with the document that stays of those with its exact text.

    Without ``history``, the table's own distinct digests are indexed and the
    largest doc_id of equal texts stays (a null doc_id is smallest; of repeated
    rows exactly one stays). With ``history`` (an index of ``build_index``), its
    members are repeats of the documents it locates and none of them stays;
    other texts are grouped among themselves. A null text counts as empty, and
    an empty table gives no rows. Columns: doc_id, keep_id, group_size, kept,
    text_sha256.
    """
    digests = digest_table(docs)
    found = look_up(digests, build_index(digests) if history is None else history)
    kept = F.col("row") == F.col("keep_row")
    if history is not None:
        found = stored(found, "digest-lookups")
        new = found.where(F.col("group_size").isNull()).select("doc_id", "row", "digest")
        old = found.where(F.col("group_size").isNotNull()).withColumn("kept", F.lit(False))
        found = old.unionByName(new.join(_groups(new), "digest").withColumn("kept", kept))
    else:
        found = found.withColumn("kept", kept)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def keep_one_copy(docs: DataFrame) -> DataFrame:
    """One document, with all its columns, of those with the same text: the one with the largest doc_id, and one row of that."""
    stays = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("stays_id"), F.unhex("text_sha256").alias("stays_digest"))
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), digest.alias("digest"))
    found = rows.join(stays, (F.col("digest") == F.col("stays_digest")) & F.col("id").eqNullSafe(F.col("stays_id")), "left_semi")
    return found.dropDuplicates(["digest", "id"]).select("row.*")
