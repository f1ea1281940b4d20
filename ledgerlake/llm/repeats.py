"""Removal of byte strings that repeat anywhere in a corpus, by suffix arrays.

A string of ``LENGTH`` bytes can only repeat if the smallest hash of its short
grams does. So every text is cut into segments, runs of strings with the same
smallest gram; segments whose gram is alone in the corpus are done with, and the
others meet in shards by their gram. A shard's suffix array, built by induced
sorting, and its permuted common prefixes then show which strings repeat. Equal
texts and equal segments are one there, with their number. Grams that too many
different segments share are cut again by longer grams until a gram is the whole
string, so a shard stays small however often a passage occurs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.suffixes import permuted_common_prefixes, suffix_array
from ledgerlake.llm.tables import stored
from ledgerlake.llm.words import byte_values, mix64, text_batches, text_buffers

LENGTH = 200
GRAMS = (32, 128, 184, LENGTH)  # bytes of a gram, from the first cut to the last
SHARED_SEGMENTS = 2_000  # segments of a gram beyond which it is cut by longer ones
SHARD_BYTES = 2 << 20  # bytes of segments whose suffixes are sorted together
_PLACE = np.uint64((1 << 24) - 1)
_BASE = 0x5DEECE66D
_VALUES = byte_values(fold_case=False)


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` bytes."""
    total, power, width = _VALUES[data], _BASE, 1
    found, done = None, 0
    while True:  # joins runs of doubling width, those that the size's binary digits ask for
        if size & width:
            if found is None:
                found = total
            else:
                n = len(data) - done - width + 1
                found = found[:n] * np.uint64(power) + total[done : done + n]
            done += width
        if 2 * width > size:
            return mix64(found[: len(data) - size + 1])
        total = total[:-width] * np.uint64(power) + total[width:]
        power, width = power * power % (1 << 64), 2 * width


def cut(data: np.ndarray, gram: int, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segments of a text: first string, the string after the last, and the smallest gram's hash.

    Strings are named by where they start. A hash is changed where its segment
    holds the gram more than once, as it may then repeat within itself: such
    segments are told by a negative first string minus one.
    """
    strings = len(data) - length + 1
    if strings <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = gram_hashes(data, gram)
    # The place in the low bits makes the leftmost of equal grams the smallest and tells where it is.
    least, span, width = (hashes & ~_PLACE) | (np.arange(len(hashes), dtype=np.uint64) & _PLACE), length - gram + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:strings], least[span - width : span - width + strings])
    start = np.arange(strings)
    place = start + (((least & _PLACE).astype(np.int64) - start) & int(_PLACE))
    keys = hashes[place]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    last = np.append(first[1:], strings)
    again = place[first] != place[last - 1]
    return np.where(again, -first - 1, first), last, keys[first]


def repeated_strings(texts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each of several different texts, whether the string at each start repeats in any of them, from their suffix array."""
    sizes = np.array([len(x) + 1 for x in texts])
    # Symbol 0 ends each text; a string with an end in it is too short to count.
    joined = np.zeros(int(sizes.sum()), np.int64)
    starts = np.cumsum(sizes) - sizes
    for at, text in zip(starts, texts):
        joined[at : at + len(text)] = np.frombuffer(text, np.uint8).astype(np.int64) + 1
    shared, previous = permuted_common_prefixes(joined, suffix_array(joined))
    ends = np.repeat(starts + sizes - 1, sizes)
    whole = np.arange(len(joined)) + length <= ends
    found = np.flatnonzero((shared >= length) & whole)
    repeats = np.zeros(len(joined), bool)
    repeats[found] = True
    repeats[previous[found]] = True
    return [repeats[at : at + len(x) - length + 1] for at, x in zip(starts, texts)]


def _runs(flags: np.ndarray) -> np.ndarray:
    """Starts and ends of the runs of true flags, as rows."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges.reshape(-1, 2)


def covered(runs: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The maximal spans of bytes under strings that start in the given runs."""
    if not len(runs):
        return runs.reshape(0, 2)
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    ends = np.maximum.accumulate(runs[:, 1] - 1 + length)
    first = np.concatenate(([True], runs[1:, 0] > ends[:-1]))
    return np.stack([runs[first, 0], ends[np.append(np.flatnonzero(first)[1:] - 1, len(runs) - 1)]], 1)


def _distinct_texts(docs: DataFrame) -> DataFrame:
    """text_id, digest, doc_id of one document, number of copies and the grams' hashes for every distinct text with a string."""

    def run(batches):
        for batch in text_batches(batches):
            data, starts = text_buffers(batch.column("text"))
            found = [cut(data[a:b], GRAMS[0]) for a, b in zip(starts[:-1], starts[1:])]
            keys = [np.concatenate([x[2], x[2][x[0] < 0]]).view(np.int64) for x in found]  # a gram that repeats within its segment counts twice
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in keys]))).astype(np.int32)
            grams = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int64), *keys])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("digest"), grams], ["doc_id", "digest", "grams"])

    rows = docs.where(F.octet_length("text") >= LENGTH).mapInArrow(run, "doc_id long, digest binary, grams array<long>")
    texts = rows.groupBy("digest").agg(F.min("doc_id").alias("of"), F.count("*").alias("copies"), F.first("grams").alias("grams"))
    return stored(texts.withColumn("text_id", F.monotonically_increasing_id()), "distinct-texts")


_SEGMENT = "id long, start long, gram long, copies long, bytes binary, again long"


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [*[pa.int64()] * 4, pa.binary(), pa.int64()]
    names = [x.split()[0] for x in _SEGMENT.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 6, kinds)], names)


def _text_segments(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """The segments of texts whose gram occurs more than once: id of the text, start, gram, copies and bytes."""
    grams = texts.select("text_id", F.explode("grams").alias("gram"), "copies")
    shared = grams.groupBy("gram").agg(F.sum("copies").alias("times")).where("times > 1").select("gram")
    wanted = grams.join(shared, "gram").groupBy("text_id").agg(F.collect_set("gram").alias("grams"))
    wanted = texts.select("text_id", F.col("digest").alias("of_digest"), "of", "copies").join(wanted, "text_id")

    def run(batches):
        for batch in text_batches(batches):
            data, starts = text_buffers(batch.column("text"))
            rows = []
            for k, (text_id, copies, grams) in enumerate(zip(batch.column("text_id").to_pylist(), batch.column("copies").to_pylist(), batch.column("grams"))):
                text = data[starts[k] : starts[k + 1]]
                first, last, keys = cut(text, GRAMS[0])
                first, keys = np.where(first < 0, -first - 1, first), keys.view(np.int64)
                for i in np.flatnonzero(np.isin(keys, grams.values.to_numpy())):
                    rows.append((text_id, int(first[i]), int(keys[i]), copies, text[first[i] : last[i] + LENGTH - 1].tobytes(), 0))
            yield _batch(rows)

    found = docs.join(wanted, (F.col("digest") == F.col("of_digest")) & F.col("doc_id").eqNullSafe(F.col("of")))
    # A document that is in the table twice gives its segments twice; its copies are counted already.
    return found.select("text_id", "copies", "grams", "text").mapInArrow(run, _SEGMENT)


def _finer_segments(segments: DataFrame, gram: int) -> DataFrame:
    """Segments of segments by a longer gram, without those whose gram is alone."""

    def run(batches):
        for batch in batches:
            rows = []
            for segment, copies, data in zip(*(batch.column(x).to_pylist() for x in ("segment", "copies", "bytes"))):
                first, last, keys = cut(np.frombuffer(data, np.uint8), gram)
                for a, b, key in zip(first.tolist(), last.tolist(), keys.view(np.int64).tolist()):
                    begin = a if a >= 0 else -a - 1
                    # A gram that repeats within its segment must not pass for one that is alone.
                    rows.append((segment, begin, key, copies, data[begin : b + LENGTH - 1], int(a < 0)))
            yield _batch(rows)

    found = stored(segments.mapInArrow(run, _SEGMENT), "finer-segments")
    shared = found.groupBy("gram").agg(F.sum(F.col("copies") + F.col("again")).alias("times")).where("times > 1").select("gram")
    return found.join(shared, "gram")


def _alone(texts: list[bytes], grams: np.ndarray, gram: int) -> np.ndarray:
    """Which of several different segments surely share no string with another and hold their gram once.

    A string reaches at least half of what a gram leaves of its length to one side
    of the gram, so two segments that share one agree on that side.
    """
    sizes = np.array([len(x) for x in texts])
    starts = np.cumsum(sizes) - sizes
    data, owner = np.frombuffer(b"".join(texts), np.uint8), np.repeat(np.arange(len(texts)), sizes)
    at = np.flatnonzero(gram_hashes(data, gram) == grams.view(np.uint64)[owner[: len(data) - gram + 1]])
    at = at[at + gram <= (starts + sizes)[owner[at]]]
    side = (LENGTH - gram + 1) // 2
    wider = gram_hashes(data, gram + side)
    alone = np.bincount(owner[at], minlength=len(texts)) == 1
    for first in (at, at - side):
        inside = (first >= starts[owner[at]]) & (first + gram + side <= (starts + sizes)[owner[at]])
        _, which, times = np.unique(wider[first[inside]], return_inverse=True, return_counts=True)
        alone[owner[at[inside]][times[which] > 1]] = False
    return alone


def _find_repeats(gram: int):
    """A function from a shard's segments to their strings that repeat: starts and ends of the runs, in turn.

    Segments that several texts hold repeat as a whole. The others are sorted with
    all segments of their gram, but for those that share nothing.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        whole = rows[rows["copies"] > 1]
        found = [(segment, np.array([0, len(data) - LENGTH + 1])) for segment, data in zip(whole["segment"], whole["bytes"])]
        rest = rows[~_alone(list(rows["bytes"]), rows["gram"].to_numpy(), gram)]
        rest = rest[rest["gram"].isin(rest.loc[rest["copies"] == 1, "gram"])]
        if len(rest):
            for segment, copies, flags in zip(rest["segment"], rest["copies"], repeated_strings(list(rest["bytes"]))):
                if copies == 1 and flags.any():
                    found.append((segment, _runs(flags).ravel()))
        return pd.DataFrame(found, columns=["segment", "runs"])

    return run


def _repeats_of(segments: DataFrame, level: int) -> DataFrame:
    """Runs of repeated strings by the id of the text (or segment) that the given segments are from."""
    segments = stored(segments.withColumn("digest", F.unhex(F.sha2("bytes", 256))), "segments")
    places = segments.dropDuplicates(["id", "start"]) if level == 0 else segments
    places = places.select("id", "start", "digest", "gram", "copies")
    # Equal segments are sorted once, however many texts hold them.
    totals = places.groupBy("gram", "digest").agg(F.sum("copies").alias("copies"))
    data = segments.groupBy("gram", "digest").agg(F.first("bytes").alias("bytes"))
    distinct = stored(totals.join(data, ["gram", "digest"]).withColumn("segment", F.monotonically_increasing_id()), "distinct-segments")
    if level == len(GRAMS) - 1:  # each segment is one string, or a run of one byte, which holds the same string several times
        string = F.substring("bytes", 1, LENGTH)
        within = distinct.where(F.octet_length("bytes") > LENGTH).select(string.alias("string")).distinct()  # one for each byte value at most
        again = distinct.where("copies = 1").join(F.broadcast(within), string == F.col("string"), "left_semi")
        runs = distinct.where("copies > 1").unionByName(again).select("segment", F.array(F.lit(0).cast("long"), (F.octet_length("bytes") - LENGTH + 1).cast("long")).alias("runs"))
    else:
        crowded = stored(distinct.groupBy("gram").count().where(F.col("count") > SHARED_SEGMENTS).select("gram"), "crowded-grams")
        finer = not crowded.isEmpty()
        few = distinct.join(crowded, "gram", "left_anti") if finer else distinct
        size = few.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
        shard = F.pmod(F.xxhash64("gram"), F.lit(size // SHARD_BYTES + 1)).alias("shard")
        runs = few.groupBy(shard).applyInPandas(_find_repeats(GRAMS[level]), "segment long, runs array<long>")
        if finer:
            again = _finer_segments(distinct.join(crowded, "gram", "left_semi"), GRAMS[level + 1])
            runs = runs.unionByName(_repeats_of(again, level + 1).select(F.col("id").alias("segment"), "runs"))
    found = places.join(distinct.select("gram", "digest", "segment"), ["gram", "digest"]).join(runs, "segment")
    moved = found.select("id", F.transform("runs", lambda x: x + F.col("start")).alias("runs"))
    return stored(moved.groupBy("id").agg(F.flatten(F.collect_list("runs")).alias("runs")), "repeated-runs")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Digest and runs of repeated strings for every distinct text that has any; ``docs`` has doc_id, digest and text."""
    texts = _distinct_texts(docs)
    runs = _repeats_of(_text_segments(docs, texts), 0)
    return texts.select("text_id", "digest").join(runs, F.col("text_id") == F.col("id")).select("digest", "runs")


def without_repeats(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` with n_bytes, n_removed, n_spans and kept, the text's remaining bytes.

    A byte goes if a string of ``LENGTH`` bytes that covers it also starts anywhere
    else in the table's texts, the same text included; strings never run from one
    text into the next. All copies go, not all but one. A null text counts as empty
    and keeps no bytes; of repeated rows each counts as a document; an empty table
    gives no rows.
    """
    clash = {"n_bytes", "n_removed", "n_spans", "kept", "digest", "runs"} & {x.lower() for x in docs.columns}
    docs = docs.drop(*clash)
    whole = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("digest", F.unhex(F.sha2("text", 256)))
    runs = repeated_runs(whole.select(F.col("doc_id").cast("long").alias("doc_id"), "digest", "text"))

    def run(batches):
        for batch in text_batches(batches):
            data, starts = text_buffers(batch.column("text"))
            rows = []
            for k, found in enumerate(batch.column("runs")):
                text = data[starts[k] : starts[k + 1]]
                spans = covered(found.values.to_numpy().reshape(-1, 2) if found.is_valid else np.empty((0, 2), np.int64))
                keep = np.ones(len(text), bool)
                for a, b in spans:
                    keep[a:b] = False
                rows.append((len(text), int(len(text) - keep.sum()), len(spans), text[keep].tobytes()))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            added = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 4, kinds)]
            others = [x for x in batch.schema.names if x != "runs"]
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in others), *added], [*others, "n_bytes", "n_removed", "n_spans", "kept"])

    joined = whole.join(runs, "digest", "left").drop("digest")
    schema = joined.drop("runs").schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    return joined.mapInArrow(run, schema)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with what stays of each text, and n_chars to match if it is there.

    Where a span cuts a character, the rest of that character goes too. A text that
    is made of repeated strings alone becomes empty; its row stays.
    """
    names = docs.columns
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    found = without_repeats(rows)
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    text = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(text)
    changed = {"text": text} | ({"n_chars": F.when(F.col("n_removed") == 0, F.col("row.n_chars")).otherwise(F.length(text).cast("long"))} if "n_chars" in names else {})
    return found.select(*(changed[x].alias(x) if x in changed else F.col("row").getField(x).alias(x) for x in names))
