"""Byte-pair encoding and decoding with a given vocabulary.

Texts are cut at white space, which no token of a word-end vocabulary crosses,
and each distinct piece is encoded once per Python worker. The merges of a piece
come from a priority queue of ranks over a doubly linked list of its symbols.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ledgerlake.llm.words import text_slices

KNOWN_PIECES = 250_000  # pieces remembered per worker, the first that it meets; bounds memory, not results
KNOWN_LENGTH = 48  # characters of the longest piece remembered
NOT_SPACE = re.compile("[\x1c-\x1f]")  # str.split cuts at these, Unicode's white space has them not


def split_at_white_space(text: str) -> list[str]:
    """The text's runs of other characters than Unicode white space."""
    return regex.findall(r"\S+", text) if NOT_SPACE.search(text) else text.split()


def byte_characters() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    names = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [names[b] for b in range(256)]


class WordBpe:
    """A lower-casing BPE vocabulary whose words end in a marked symbol, read from a tokenizer file's JSON."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model = parsed["model"]
        self.end = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        self.merges = {(self.vocab[a], self.vocab[b]): (rank, self.vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.characters = byte_characters()
        self.tokens = {i: token for token, i in self.vocab.items()}
        specials = {x["content"]: x["id"] for x in parsed["added_tokens"]}
        self.specials = {text: number.to_bytes(4, "little") for text, number in specials.items()}
        self.tokens |= {number: text for text, number in specials.items()}
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(specials, key=len, reverse=True))) + ")") if specials else None
        split = next(x for x in parsed["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.ids = {i: i.to_bytes(4, "little") for i in self.tokens}
        self.known_words: dict[str, bytes] = {}
        self.known_pieces: dict[str, bytes] = {}

    def merge(self, word: str) -> list[int]:
        """Token ids of one word: merge the pair of lowest rank, leftmost first, until none is left."""
        symbols = [self.characters[b] for b in word.encode()]
        symbols[-1] += self.end
        ids = [self.vocab[s] for s in symbols]
        n, merges = len(ids), self.merges
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        queue = [(*found, i, ids[i], ids[i + 1]) for i in range(n - 1) if (found := merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(queue)
        while queue:
            _, merged, i, left, right = heapq.heappop(queue)
            j = after[i]
            if j < 0 or ids[i] != left or ids[j] != right:
                continue  # stale: one of the two symbols has merged meanwhile
            ids[i], ids[j] = merged, -1
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
                if found := merges.get((merged, ids[k])):
                    heapq.heappush(queue, (*found, i, merged, ids[k]))
            h = before[i]
            if h >= 0 and (found := merges.get((ids[h], merged))):
                heapq.heappush(queue, (*found, h, ids[h], merged))
        return [i for i in ids if i >= 0]

    def _piece(self, piece: str) -> bytes:
        found = []
        # Each character is lowered by itself, as the vocabulary's own normalizer does.
        plain = piece.lower() if piece.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", piece)))
        for word in self.words.findall(plain):
            if (ids := self.known_words.get(word)) is None:
                ids = b"".join(i.to_bytes(4, "little") for i in self.merge(word))
                if len(self.known_words) < KNOWN_PIECES and len(word) <= KNOWN_LENGTH:
                    self.known_words[word] = ids
            found.append(ids)
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        if self.special and "<|" in text and len(parts := self.special.split(text)) > 1:
            return b"".join(self.specials[x] if k % 2 else self.encode(x) for k, x in enumerate(parts))
        known = self.known_pieces
        pieces = split_at_white_space(text)
        found = list(map(known.get, pieces))
        if None in found:
            for k, ids in enumerate(found):
                if ids is None:
                    found[k] = ids = self._piece(pieces[k])
                    if len(known) < KNOWN_PIECES and len(pieces[k]) <= KNOWN_LENGTH:
                        known[pieces[k]] = ids
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        """The tokens' vocabulary strings joined by spaces, as a tokenizer without a decoder writes them."""
        return " ".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


_encoders: dict[str, WordBpe] = {}


def word_bpe(spec: str) -> WordBpe:
    """One encoder per Python worker and vocabulary, so that pieces stay known between batches."""
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = WordBpe(spec)
    return _encoders[key]


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every document's text, encoded and decoded again.

    A null text counts as empty and has no ids; rows may repeat. Columns:
    doc_id, ids (little-endian unsigned 32-bit integers) and decoded.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()

    def run(batches):
        bpe = word_bpe(spec)
        for batch in batches:
            for rows in text_slices(batch.column("text")):
                ids = [bpe.encode(x or "") for x in batch.column("text")[rows].to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[rows], pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())], ["doc_id", "ids", "decoded"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded string")
