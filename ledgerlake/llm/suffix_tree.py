"""Language-model scores by a probabilistic suffix tree over words.

The tree's states are contexts of one or more preceding words. A context becomes a
state if the words that follow it diverge enough from those that follow its own
suffix; longer contexts are tried beneath states until none passes this test or
the greatest length is reached.
Next-word distributions give up a discount that goes to the suffix, down to
smoothed word frequencies, so every text has a probability. Each word is scored by
the longest state that its preceding words end with.

The corpus stays where it is, as batches of numbered words. For each level of the
tree every batch asks once for each of its distinct sequences, in packed form, and
gets back what the whole corpus knows of it. So a frequent word costs no more than
one entry per batch, and no task holds the tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import gathered_by, stored_by
from ledgerlake.llm.words import mix64, word_hashes

LEAST_COUNT = 4  # occurrences from which a sequence of words is kept
LONGEST_CONTEXT = 4  # words; where one word repeats many times, ever longer contexts would pass the test
DISCOUNT = 0.75
DIVERGENCE = 12.0  # nats by which a context must improve its followers' probability over its suffix
PRIOR = 0.1  # added to every word's count
END = 1  # stands for the end of a document among the word hashes
BLOCK_TOKENS = 1 << 20  # tokens of a batch of documents, more only if one document has more
BUCKET_TOKENS = 1 << 21  # tokens whose sequences are counted together
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_CODED = "batch long, doc_ids array<long>, held_out array<boolean>, lengths array<long>, codes binary, words binary, tokens long, learned long"
_REQUEST = "bucket long, batch long, size long, keys binary, sums array<binary>"
_ANSWER = "of_batch long, step int, bucket long, size long, answer binary, found long"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _names(schema: str) -> list[str]:
    return [x.split()[0] for x in schema.split(", ")]


def _kind(step: int) -> str:
    """The type of a step's numbers: counts of sequences, or sums and shares of contexts."""
    return "<f4" if step and step % 2 == 0 else "<i8"


def _pack(values: np.ndarray) -> bytes:
    """Compress numbers after putting their first bytes together, then their second ones, and so on."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, n: int, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, int(n) * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, -1).T).view(kind).ravel()


def coded_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Batches of documents as numbers into the batch's own distinct words, stored by batch."""

    def run(batches):
        k = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            hashes, first = word_hashes(batch.column("text"))
            sizes = np.diff(first) + 1
            hashes = np.insert(hashes, first[1:], np.uint64(END))  # each document ends with a token of its own
            doc_ids, all_held = batch.column("doc_id").to_pylist(), np.array(batch.column("held_out").to_pylist(), bool)
            for docs, tokens in _blocks(sizes):
                lengths, held = sizes[docs], all_held[docs]
                words, codes = np.unique(hashes[tokens], return_inverse=True)
                row = ((TaskContext.get().partitionId() << 32) + k, doc_ids[docs], held, lengths, _pack(codes.astype("<u4")), words.tobytes(), len(codes), int(lengths[~held].sum()))
                kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds)], _names(_CODED))
                k += 1

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    return stored_by(rows.mapInArrow(run, _CODED), "batch", "coded-documents")


def _blocks(lengths: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Runs of whole documents of about BLOCK_TOKENS tokens: which documents, and which of the batch's tokens."""
    ends = np.cumsum(lengths)
    cuts = np.flatnonzero(np.diff((ends - 1) // BLOCK_TOKENS, prepend=-1, append=-1))
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield slice(a, b), slice(int(ends[a] - lengths[a]), int(ends[b - 1]))


@dataclass(frozen=True)
class Corpus:
    """What every batch has to know: all tokens, those to learn from, and how many different ones these are."""

    tokens: int
    learned: int = 0
    distinct: int = 0

    @property
    def key_bits(self) -> int:
        """Bits of a sequence's key: two sequences share one less than once in a million times."""
        return min(64, max(40, self.tokens.bit_length() + 20))

    def base(self, counts: np.ndarray) -> np.ndarray:
        """Smoothed frequencies; without any document to learn from, all tokens are equally unlikely."""
        return (counts + PRIOR) / (self.learned + PRIOR * (self.distinct + 1))


class Batch:
    """A batch's tokens on their way through the levels of the tree.

    Steps alternate: step 0 asks how often each word occurs; then each level asks
    how often its sequences occur (odd steps), and which of their contexts are
    states (even steps).
    """

    def __init__(self, row: pd.Series, answers: pd.DataFrame, corpus: Corpus):
        self.row, self.corpus = row, corpus
        self.answers = {step: rows.sort_values("bucket") for step, rows in answers.groupby("step")}
        self.lengths, self.held = np.asarray(row["lengths"]), np.asarray(row["held_out"], bool)
        self.words = np.frombuffer(row["words"], "<u8")
        self.codes = _unpack(row["codes"], row["tokens"], "<u4")
        self.learned = np.repeat(~self.held, self.lengths)

    def answer(self, step: int) -> np.ndarray:
        rows = self.answers.get(step)
        return np.empty(0, _kind(step)) if rows is None else np.concatenate([_unpack(x, n, _kind(step)) for x, n in zip(rows["answer"], rows["size"])])

    def follow(self, steps: int, score: bool = False) -> tuple[np.ndarray, list[np.ndarray]] | None:
        """With the answers of so many steps, the next one's distinct keys in order and what is to be summed for each.

        To ``score``, nothing more is asked for. Only this and the question for
        states need the tokens' probabilities.
        """
        if not steps:
            return self.words, [np.bincount(self.codes[self.learned], minlength=len(self.words))]
        self.counts = self.answer(0) >> 1
        weigh = score or steps % 2 == 0
        if weigh:
            self.chances = self.corpus.base(self.counts)[self.codes]
        place = np.arange(len(self.codes)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        # The distinct sequences of this level's length, how often each occurs (0: too rare), and which one ends at each token.
        keys, kept, ids = self.words, np.where(self.counts >= LEAST_COUNT, self.counts, 0), self.codes
        at = np.flatnonzero(place > 0)
        for step in range(1, steps if score else steps + 1, 2):
            known = (kept > 0)[ids]
            at = at[known[at - 1]]
            context, frequent = ids[at - 1], known[at]  # a longer sequence is never more frequent
            ends, before = at[frequent], context[frequent]
            longer = mix64(keys[before] * _FACTOR + self.words[self.codes[ends]]) >> np.uint64(64 - self.corpus.key_bits)
            distinct, which = np.unique(longer, return_inverse=True)
            if step == steps:
                return distinct, [np.bincount(which[self.learned[ends]], minlength=len(distinct))]
            answer = self.answer(step)
            counts = answer >> 1
            asked = np.bincount(context, minlength=len(keys)) > 0
            if step + 1 == steps:
                one = np.zeros(len(distinct), np.int64)
                one[which] = np.arange(len(which))  # any place of each sequence
                mine = np.flatnonzero(answer & 1)
                of, lower = before[one[mine]], self.chances[ends[one[mine]]]
                share, own = counts[mine] / kept[of], (counts[mine] - DISCOUNT) / kept[of]
                return keys[asked], [np.bincount(of, x, len(keys))[asked] for x in (counts[mine], share, own, lower, counts[mine] * np.log(own / lower))]
            rests = np.zeros(len(keys))
            rests[asked] = self.answer(step + 1)
            beneath = (rests > 0)[context]
            if weigh:
                own = np.zeros(len(at))
                own[frequent] = np.where(counts > 0, counts - DISCOUNT, 0)[which] / kept[before]
                self.chances[at[beneath]] = own[beneath] + rests[context[beneath]] * self.chances[at[beneath]]
            at = at[beneath]
            ids = np.full(len(self.codes), len(distinct))  # a last entry stands for sequences that were not asked for
            ids[ends] = which
            keys, kept = np.append(distinct, np.uint64(0)), np.append(counts, 0)
            at = at[place[at] > (step + 1) // 2]
        return None

    def requests(self, steps: int, buckets: int) -> pd.DataFrame:
        """The next step's keys, dealt to buckets by their first bits."""
        keys, sums = self.follow(steps)
        bits = 64 if steps in (0, 2) else self.corpus.key_bits  # single words keep their whole hash
        bucket = ((keys >> np.uint64(bits - 32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
        rows = [(bucket[a], self.row["batch"], b - a, _pack(np.diff(keys[a:b], prepend=np.uint64(0))), [_pack(x[a:b].astype(_kind(steps))) for x in sums]) for a, b in zip(cuts[:-1], cuts[1:])]
        return pd.DataFrame(rows, columns=_names(_REQUEST))

    def scores(self, steps: int) -> pd.DataFrame:
        self.follow(steps, score=True)
        first = np.cumsum(self.lengths) - self.lengths
        per_token = ((self.counts > 0)[self.codes].astype(np.int64), np.log10(self.corpus.base(self.counts))[self.codes], np.log10(self.chances))
        known, base, score = (np.add.reduceat(x, first) for x in per_token)
        columns = [pd.array(self.row["doc_ids"], "Int64"), self.held, self.lengths, known, self.corpus.learned, base, score]
        return pd.DataFrame(dict(zip(_names(_SCORES), columns)))


def frequent(least: int) -> Callable:
    """Answers with twice the count of each key that is frequent enough, plus 1 for the first batch that asks."""

    def decide(which: np.ndarray, first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, int]:
        kept = np.where(counts >= least, counts, 0).astype("<i8")
        answer = 2 * kept[which]
        answer[first] += kept > 0
        return answer, int(np.count_nonzero(kept))

    return decide


def states(which: np.ndarray, first: np.ndarray, count, share, own, lower, gain) -> tuple[np.ndarray, int]:
    """Answers with what each context leaves to its suffix, or 0 if it is no state.

    The sums run over the context's frequent followers; its other ones count as one.
    """
    rest = np.clip(1 - own, 1e-9, 1)
    others = np.where(share > 0, count / np.where(share > 0, share, 1) - count, 0)
    gain = gain + np.where(others > 0.5, others * np.log(rest / np.clip(1 - lower, 1e-9, 1)), 0)
    rest = np.where((share > 0) & (gain >= DIVERGENCE), rest, 0).astype("<f4")
    return rest[which], int(np.count_nonzero(rest))


def _answered(rows: pd.DataFrame, step: int, decide: Callable) -> pd.DataFrame:
    """Add up a bucket's requests by key, and answer each in its own order."""
    rows = rows.sort_values("batch")
    sizes = rows["size"].to_numpy()
    keys = np.concatenate([np.cumsum(_unpack(x, n, "<u8"), dtype=np.uint64) for x, n in zip(rows["keys"], sizes)])
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    sums = [np.bincount(which, np.concatenate([_unpack(x, n, _kind(step)) for x, n in zip(column, sizes)]), len(first)) for column in zip(*rows["sums"])]
    answer, found = decide(which, first, *sums)
    ends = np.cumsum(sizes)
    answers = [_pack(answer[end - n : end]) for end, n in zip(ends, sizes)]
    found = np.where(np.arange(len(rows)) == 0, found, 0)
    return pd.DataFrame({"of_batch": rows["batch"], "step": step, "bucket": rows["bucket"], "size": sizes, "answer": answers, "found": found})


def score_documents(docs: DataFrame, held_out: Column, longest_context: int = LONGEST_CONTEXT) -> DataFrame:
    """Log10 probabilities of every document's whole text, learned from those that are not held out.

    Tokens are the words (A-Z in lower case) and one end. A null text counts as
    empty and has the end alone; repeated rows have a row each and count as often;
    an empty table gives no rows. Columns: doc_id, held_out, n_tokens, n_known
    (tokens that the other documents hold), train_tokens, base_score (by frequency
    alone) and score.
    """
    coded = coded_documents(docs, held_out)
    tokens, learned = coded.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("learned"), F.lit(0))).first()
    corpus, buckets = Corpus(tokens, learned), tokens // BUCKET_TOKENS + 1
    answers = docs.sparkSession.createDataFrame([], _ANSWER)

    def per_batch(work: Callable[[Batch], pd.DataFrame], schema: str) -> DataFrame:
        known = corpus
        run = lambda left, right: work(Batch(left.iloc[0], right, known))
        return coded.groupBy("batch").cogroup(answers.groupBy("of_batch")).applyInPandas(run, schema)

    def ask(step: int, decide: Callable) -> int:
        nonlocal answers
        requests = per_batch(lambda batch: batch.requests(step, buckets), _REQUEST)
        answers = add(requests.groupBy("bucket").applyInPandas(lambda rows: _answered(rows, step, decide), _ANSWER))
        return answers.where(F.col("step") == step).agg(F.coalesce(F.sum("found"), F.lit(0))).first()[0]

    with gathered_by(docs.sparkSession, "of_batch", "tree-answers") as add:
        corpus = Corpus(tokens, learned, ask(0, frequent(1)))
        steps = 1
        while steps < 2 * longest_context and ask(steps, frequent(LEAST_COUNT)) and ask(steps + 1, states):
            steps += 2
    return per_batch(lambda batch: batch.scores(steps), _SCORES)
