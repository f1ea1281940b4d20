"""Token ids of whole texts as the tokenizers library gives them, at the speed of a rank-based encoder.

The merges of a BPE vocabulary run in the order of its ids, so an encoder that
knows each token's bytes and rank finds the same ids. Texts with characters on
whose classes the two libraries' Unicode tables might differ go to the
tokenizers library itself.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array

import tiktoken

from ledgerlake.llm.bpe import WordBpe, byte_characters

# How byte-level vocabularies of this family cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
UNUSUAL = re.compile("[^\x00-ɏ -⁯]")
_END_BYTE = b"\xff"  # is in no UTF-8 text, so it can mark the end of a word


def _ranks(vocab: dict[str, int], end: str | None, specials: dict[str, int]) -> dict[bytes, int]:
    """The rank of each token's bytes."""
    values = {character: value for value, character in enumerate(byte_characters())}
    found = {}
    for token, rank in vocab.items():
        if token not in specials:
            ends = bool(end) and token.endswith(end)
            found[bytes(values[c] for c in (token[: -len(end)] if ends else token)) + _END_BYTE * ends] = rank
    return found


class TextTokenizer:
    """Encodes with a byte-level vocabulary."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        parsed = json.loads(spec)
        specials = {x["content"]: x["id"] for x in parsed["added_tokens"]}
        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        self.ranked = tiktoken.Encoding("ranked", pat_str=SPLIT, mergeable_ranks=_ranks(parsed["model"]["vocab"], None, specials), special_tokens=specials)
        self.largest_id = self.library.get_vocab_size() - 1

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        if UNUSUAL.search(text):
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        return self.ranked.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


class WordTokenizer(WordBpe):
    """Encodes with a vocabulary of marked word ends."""

    def __init__(self, spec: str):
        super().__init__(spec)
        specials = {x["content"]: x["id"] for x in json.loads(spec)["added_tokens"]}
        self.ranked = tiktoken.Encoding("ranked", pat_str=r"[\s\S]+", mergeable_ranks=_ranks(self.vocab, self.end, specials), special_tokens={})
        self.largest_id = max(self.tokens)

    def merge(self, word: str) -> list[int]:
        return self.ranked._core_bpe.encode_single_piece(word.encode() + _END_BYTE)


_tokenizers: dict[str, TextTokenizer | WordTokenizer] = {}


def text_tokenizer(spec: str) -> TextTokenizer | WordTokenizer:
    """One tokenizer per Python worker and vocabulary."""
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _tokenizers:
        marked = json.loads(spec)["model"]["end_of_word_suffix"]
        _tokenizers[key] = (WordTokenizer if marked else TextTokenizer)(spec)
    return _tokenizers[key]


def read_spec(tokenizer_file: str) -> str:
    """A tokenizer file's JSON; a few MB, sent to the executors with the tasks."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return file.read()
