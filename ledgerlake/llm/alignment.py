"""Which tokens of two vocabularies cover the same text.

Both tokenizers encode a whole text. Where a token of each ends and the next
begins with a space, the text can be cut without cutting a token: these anchors
split it into windows of token ids, mostly single words. What a window's tokens
share is worked out once per pair of id tuples and remembered.

A window falls into groups at the byte offsets where tokens of both vocabularies
end. Tokens of one group are linked.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.bpe import byte_characters
from ledgerlake.llm.tables import stored
from ledgerlake.llm.tokens import UNUSUAL, TextTokenizer, read_spec
from ledgerlake.llm.words import mix64, text_slices

KNOWN_BYTES = 96 << 20  # of windows remembered per worker, about; bounds memory, not results
_SECOND = 1 << 31  # marks ids of the second vocabulary in a window's key
_LOW = (1 << 32) - 1
_ONCE = (1).to_bytes(8, "little")
_NONE = np.empty(0, "<u4")


class _Vocabulary:
    """What a tokenizer's ids stand for: their bytes, their lengths and whether they begin with a space."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = [len(x) for x in tokens]
        self.lengths = np.array(self.sizes, np.int64)
        self.spaced = np.array([x.startswith(b" ") for x in tokens])

    def spells(self, ids: np.ndarray, text: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())) == text


class ByteVocabulary(_Vocabulary):
    """A byte-level vocabulary; the strings of its special tokens are ordinary text."""

    def __init__(self, spec: str):
        self.tokenizer = TextTokenizer(spec)
        self.tokenizer.library.encode_special_tokens = True
        values = {character: value for value, character in enumerate(byte_characters())}
        parsed = json.loads(spec)
        tokens = [b""] * (self.tokenizer.largest_id + 1)
        for token, i in parsed["model"]["vocab"].items():
            tokens[i] = bytes(values[c] for c in token) if all(c in values for c in token) else token.encode()
        super().__init__(tokens)

    def encode(self, text: str) -> np.ndarray:
        if UNUSUAL.search(text):
            return np.array(self.tokenizer.library.encode(text, add_special_tokens=False).ids, "<u4")
        return self.tokenizer.ranked.encode_to_numpy(text, disallowed_special=()).astype("<u4")


class PieceVocabulary(_Vocabulary):
    """A vocabulary of pieces that puts a space before each text and falls back to single bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = range(self.processor.get_piece_size())
        super().__init__([bytes([int(p[3:5], 16)]) if self.processor.is_byte(i) else p.replace("▁", " ").encode() for i in pieces for p in [self.processor.id_to_piece(i)]])

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.processor.encode(text), "<u4")


Window = tuple[str, int, bytes, bytes]  # groups as text, their number, linked ids (first << 32 | second) and how many token pairs each stands for, as 64-bit integers


def align_window(first: list[int], second: list[int], a: _Vocabulary, b: _Vocabulary) -> Window:
    """Cut a window where tokens of both vocabularies end, and link the tokens of each group."""
    if len(first) == len(second) == 1:
        return f"{first[0]}|{second[0]}", 1, (first[0] << 32 | second[0]).to_bytes(8, "little"), _ONCE
    groups, links, i, j = [], {}, 0, 0
    while i < len(first):
        from_i, from_j = i, j
        left, right = a.sizes[first[i]], b.sizes[second[j]]
        while left != right:  # the side that is behind takes its next token
            if left < right:
                i += 1
                left += a.sizes[first[i]]
            else:
                j += 1
                right += b.sizes[second[j]]
        i, j = i + 1, j + 1
        if i - from_i == j - from_j == 1:
            x, y = first[from_i], second[from_j]
            groups.append(f"{x}|{y}")
            links[x << 32 | y] = links.get(x << 32 | y, 0) + 1
        else:
            groups.append(",".join(map(str, first[from_i:i])) + "|" + ",".join(map(str, second[from_j:j])))
            others = Counter(second[from_j:j])
            for x, n in Counter(first[from_i:i]).items():
                for y, times in others.items():
                    links[x << 32 | y] = links.get(x << 32 | y, 0) + n * times
    times = _ONCE * len(links) if max(links.values()) == 1 else array("q", links.values()).tobytes()
    return ";".join(groups), len(groups), array("q", links).tobytes(), times


class Aligner:
    """Aligns texts, remembering windows between calls."""

    def __init__(self, spec: str, model: bytes):
        self.a, self.b = ByteVocabulary(spec), PieceVocabulary(model)
        self.known: dict[bytes, Window] = {}
        self.room = KNOWN_BYTES

    def window(self, key: bytes) -> Window:
        """The alignment of a window by its key, the ids of both vocabularies."""
        found = self.known.get(key)
        if found is None:
            ids = memoryview(key).cast("I").tolist()
            found = align_window([x for x in ids if x < _SECOND], [x - _SECOND for x in ids if x >= _SECOND], self.a, self.b)
            size = 450 + len(key) + len(found[0]) + 2 * len(found[2])
            if size <= self.room:
                self.known[key] = found
                self.room -= size
        return found

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """A text's ids in both vocabularies; none if it is empty or the tokens don't spell it."""
        if text:
            plain = (" " + text).encode()
            first, second = self.a.encode(" " + text), self.b.encode(text)
            if self.a.spells(first, plain) and self.b.spells(second, plain):
                return first, second
        return _NONE, _NONE


def cut_windows(first: np.ndarray, second: np.ndarray, a: _Vocabulary, b: _Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Where the windows begin in the ids of texts that both vocabularies spell, one text after the other.

    They begin where tokens of both start at one byte, a space: there the tokens
    before end together. Every text starts with a space.
    """
    starts, spaced = [], []
    for vocabulary, ids in ((a, first), (b, second)):
        lengths = vocabulary.lengths[ids]
        spaced.append(np.flatnonzero(vocabulary.spaced[ids]))
        starts.append((np.cumsum(lengths) - lengths)[spaced[-1]])
    marked = np.zeros((2, max((x[-1] + 1 for x in starts if len(x)), default=0)), bool)
    for row, at in zip(marked, starts):
        row[at] = True
    return spaced[0][marked[1][starts[0]]], spaced[1][marked[0][starts[1]]]


def _window_hashes(ids: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each window's ids in their order."""
    place = np.arange(len(ids)) - np.repeat(begins, np.diff(begins, append=len(ids)))
    return np.add.reduceat(mix64(ids.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(32))), begins)


_aligners: dict[str, Aligner] = {}


def _aligner(spec: str, model: bytes) -> Aligner:
    """One aligner per Python worker and pair of vocabularies."""
    key = hashlib.sha256(spec.encode() + model).hexdigest()
    if key not in _aligners:
        _aligners[key] = Aligner(spec, model)
    return _aligners[key]


def _expanded(first: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The places first[c] .. first[c + 1] - 1 of each chosen list, one after the other."""
    sizes = first[chosen + 1] - first[chosen]
    return np.arange(sizes.sum()) + np.repeat(first[chosen] - (np.cumsum(sizes) - sizes), sizes)


_ALIGNED = "block long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, groups_sha256 array<string>, places binary, times binary, pairs array<long>, holders array<long>"


def _aligned_block(aligner: Aligner, doc_ids: list[int | None], texts: list[str | None]) -> list:
    """One row of a block: each document's figures, its links by their place in the block's list of pairs, and how many documents hold each pair."""
    tokens = [aligner.tokens(text) for text in texts]
    n_a, n_b = (np.array([len(x[side]) for x in tokens], np.int64) for side in (0, 1))
    first, second = (np.concatenate([x[side] for x in tokens]) for side in (0, 1))
    begins_a, begins_b = cut_windows(first, second, aligner.a, aligner.b)
    # The windows of each document, as numbers among the block's distinct ones.
    _, at, used = np.unique(_window_hashes(first, begins_a) + mix64(_window_hashes(second, begins_b)), return_index=True, return_inverse=True) if len(first) else [np.empty(0, np.int64)] * 3
    x, y = first.tobytes(), (second + np.uint32(_SECOND)).tobytes()
    places = [(4 * edge).tolist() for begins, ids in ((begins_a, first), (begins_b, second)) for edge in (begins[at], np.append(begins, len(ids))[at + 1])]
    windows = [aligner.window(x[p:q] + y[r:s]) for p, q, r, s in zip(*places)]
    ends = np.searchsorted(begins_a, np.cumsum(n_a))
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    n_groups = np.bincount(owner, weights=np.array([w[1] for w in windows], np.int64)[used], minlength=len(texts)).astype(np.int64)
    groups, numbers = [w[0] for w in windows], used.tolist()
    digests = [hashlib.sha256(";".join([groups[w] for w in numbers[p:q]]).encode()).hexdigest() if q > p else "" for p, q in zip([0, *ends[:-1].tolist()], ends.tolist())]

    listed = lambda part: np.frombuffer(b"".join([w[part] for w in windows]), np.int64)
    pairs, which = np.unique(listed(2), return_inverse=True)
    times, start = listed(3), np.cumsum([0, *(len(w[2]) // 8 for w in windows)])
    # Each document's distinct windows, then its distinct pairs.
    held, repeats = np.unique((owner << 32) | used, return_counts=True)
    at, n = _expanded(start, held & _LOW), np.diff(start)[held & _LOW]
    links, order = np.unique((np.repeat(held >> 32, n) << 32) | which[at], return_inverse=True)
    total = np.bincount(order, weights=times[at] * np.repeat(repeats, n), minlength=len(links)).astype(np.int64)
    sizes, places = np.bincount(links >> 32, minlength=len(texts)), links & _LOW
    return [doc_ids, n_a, n_b, n_groups, digests, np.concatenate([sizes, places]).astype("<u4").tobytes(), total.tobytes(), pairs, np.bincount(places, minlength=len(pairs))]


def aligned_documents(docs: DataFrame, tokenizer_file: str, piece_model_file: str) -> DataFrame:
    """Blocks of documents with their figures and links, and the number of a block's documents that hold each pair."""
    spec = read_spec(tokenizer_file)
    with open(piece_model_file, "rb") as file:
        model = file.read()

    def run(batches):
        k = TaskContext.get().partitionId() << 32
        kinds = [pa.int64(), *[pa.list_(pa.int64())] * 4, pa.list_(pa.string()), pa.binary(), pa.binary(), *[pa.list_(pa.int64())] * 2]
        names = [x.split()[0] for x in _ALIGNED.split(", ")]
        for batch in batches:
            for rows in text_slices(batch.column("text")):
                found = _aligned_block(_aligner(spec, model), *(batch.column(x)[rows].to_pylist() for x in ("doc_id", "text")))
                yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip([k, *found], kinds)], names)
                k += 1

    return stored(docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, _ALIGNED), "aligned-documents")


def _with_counts(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """The documents of a block with what the whole corpus says about their links."""
    row = left.iloc[0]
    known = np.zeros((2, len(right)), np.int64)
    known[:, right["place"]] = right["count"], right["best"]
    n = len(row["doc_ids"])
    links, times = np.frombuffer(row["places"], "<u4"), np.frombuffer(row["times"], np.int64)
    ends, places = np.cumsum(links[:n], dtype=np.int64), links[n:]

    def summed(weights: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(weights))[ends], prepend=0)

    figures = {name: row[name] for name in ("n_a", "n_b", "n_groups")}
    sums = {"n_links": summed(times), "n_best": summed(times * known[1][places]), "count_sum": summed(times * known[0][places])}
    return pd.DataFrame({"doc_id": pd.array(row["doc_ids"], "Int64"), **figures, **sums, "groups_sha256": row["groups_sha256"]})


def link_counts(aligned: DataFrame) -> DataFrame:
    """For each linked pair of ids, in how many documents it is linked, and whether no pair of the same first id is in more."""
    listed = aligned.select(F.explode(F.arrays_zip("pairs", "holders")).alias("x")).select("x.pairs", "x.holders")
    counts = stored(listed.groupBy(F.col("pairs").alias("pair")).agg(F.sum("holders").alias("count")).withColumn("first_id", F.shiftright("pair", 32)), "link-counts")
    most = counts.groupBy("first_id").agg(F.max("count").alias("most"))
    return counts.join(most, "first_id").select("pair", "first_id", F.col("pair").bitwiseAND(F.lit(_LOW)).alias("second_id"), "count", (F.col("count") == F.col("most")).cast("int").alias("best"))


def align_tokens(docs: DataFrame, tokenizer_file: str, piece_model_file: str) -> DataFrame:
    """How the tokens of two vocabularies cover each document's whole text, and how common its links are in the corpus.

    The first vocabulary is byte-level and encodes a space and the text; the second
    puts the space there itself. A text that is null or empty, or that the tokens
    of either vocabulary don't spell byte by byte, has no tokens: its figures are 0
    and its digest is ''. Repeated rows have a row each and count as documents; an
    empty table gives no rows. Columns: doc_id, n_a, n_b (tokens), n_groups,
    n_links (pairs of tokens in one group), n_best (links whose pair of ids is in
    the most documents for its first id), count_sum (of the links' document counts)
    and groups_sha256 (of the groups' ids, as in ``1,2|3;4|5,6``).
    """
    aligned = aligned_documents(docs, tokenizer_file, piece_model_file)
    places = aligned.select(F.col("block").alias("of_block"), F.posexplode("pairs").alias("place", "pair"))
    known = places.join(link_counts(aligned).select("pair", "count", "best"), "pair").select("of_block", "place", "count", "best")
    columns = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return aligned.select("block", "doc_ids", "n_a", "n_b", "n_groups", "groups_sha256", "places", "times").groupBy("block").cogroup(known.groupBy("of_block")).applyInPandas(_with_counts, columns)
