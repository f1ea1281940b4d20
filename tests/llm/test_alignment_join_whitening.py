"""Token alignment, the exact similarity join and whitening against plain computations of the same results."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlake.llm import alignment, jaccard_join, whitening
from ledgerlake.llm.bpe import byte_characters
from ledgerlake.llm.jobs import tokenizer_file

# Made-up texts with odd characters, special tokens as text, and one that a piece vocabulary can't spell.
ODD = [None, "", " ", "one", "one", "a▁b", "<|endoftext|> x </s>", "\x00 ", "日本語 テスト" * 9, " " * 700 + "x", "é" * 90, "🙂🙃 " * 9, "\n\n\n  \t x", "The unbelievable, unbelievable heron's waiting."]


def linked_ids(texts):
    """Each text's groups of token ids and their links, token by token."""
    a, b = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    values = {c: i for i, c in enumerate(byte_characters())}
    for text in texts:
        first, second = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        spelled_a = [bytes(values[c] for c in a.id_to_token(x)) for x in first]
        spelled_b = [bytes([int(b.id_to_piece(x)[3:5], 16)]) if b.is_byte(x) else b.id_to_piece(x).replace("▁", " ").encode() for x in second]
        if not text or {b"".join(spelled_a), b"".join(spelled_b)} != {(" " + text).encode()}:
            yield [], []
            continue
        ends_a, ends_b = np.cumsum([*map(len, spelled_a)]), np.cumsum([*map(len, spelled_b)])
        cuts = sorted({*ends_a} & {*ends_b})
        groups = [([x for x, e in zip(first, ends_a) if low < e <= high], [x for x, e in zip(second, ends_b) if low < e <= high]) for low, high in zip([0, *cuts], cuts)]
        yield groups, [(x, y) for left, right in groups for x in left for y in right]


def test_tokens_are_aligned(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD)], "doc_id long, text string, n_a int").repartition(3)
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    found = {r.doc_id: r for r in alignment.align_tokens(docs, *files).collect()}
    wanted = [*linked_ids(ODD)]
    counts = Counter(pair for _, links in wanted for pair in set(links))
    most = {x: max(n for (first, _), n in counts.items() if first == x) for x, _ in counts}
    for i, (groups, links) in enumerate(wanted):
        row, text = found[i], ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links))
        assert (row.count_sum, row.n_best) == (sum(counts[x] for x in links), sum(counts[x] == most[x[0]] for x in links))
        assert row.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if groups else "")
    assert found[5].n_a == 0 and found[13].n_groups > 0
    assert alignment.align_tokens(docs.where("false"), *files).count() == 0


def edited(rng, words, n):
    words = list(words)
    for at in rng.integers(0, len(words), n):
        words[at] = f"new{rng.integers(1 << 30)}"
    return " ".join(words)


def components(texts, size, percent):
    sets = {}
    for i, text in texts:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, own in sets.items():
            near = [root[j] for j, other in sets.items() if own and 100 * len(own & other) >= percent * len(own | other)]
            if near and min(near) < root[i]:
                root[i], changed = min(near), True
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize(("leaf", "block"), [(jaccard_join.LEAF, jaccard_join.BLOCK_SHINGLES), (4, 200)])
def test_similarity_join_finds_every_link(spark, monkeypatch, leaf, block):
    # Made-up groups of copies with more and more changes, all with one common passage, so that regions hold several components.
    rng = np.random.default_rng(12)
    passage = [f"common{i}" for i in range(40)]
    texts = [(0, None), (1, " \n"), (2, "Two words"), (3, "two WORDS"), (4, "two words more")]
    for group in range(6):
        base = passage + [f"w{group // 2}x{i}" for i in range(30)] + [f"g{group}x{i}" for i in range(4)]
        texts += [(len(texts) + k, edited(rng, base, k % 5)) for k in range(25)]
    monkeypatch.setattr(jaccard_join, "LEAF", leaf)
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts] + [(7, texts[7][1], "x")], "doc_id long, text string, node string").repartition(4)
    found = jaccard_join.jaccard_components(docs).collect()
    wanted = components(texts, 5, 80)
    assert len(found) == len(texts) + 1 and len({c for _, c in wanted.values()}) > 8
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == wanted
    assert jaccard_join.jaccard_components(docs.where("false")).count() == 0


def test_similarity_join_moves_each_set_once_to_a_group(spark, monkeypatch):
    # Made-up copies with changes: the regions around a component have most members in common.
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(i, edited(rng, base, i % 6)) for i in range(120)], "doc_id long, text string")
    moved, in_rounds = [], jaccard_join._in_rounds

    def watch(rows, key, nodes, run, purpose):
        if purpose == "links-in-regions":
            moved.extend((r.group, r.node) for r in rows.collect())
        return in_rounds(rows, key, nodes, run, purpose)

    monkeypatch.setattr(jaccard_join, "_in_rounds", watch)
    jaccard_join.jaccard_components(docs)
    assert moved and len(moved) == len(set(moved))


def test_cells_of_a_region_lose_no_link():
    rng = np.random.default_rng(3)
    sets = []
    for centre in range(12):
        base = rng.integers(0, 1 << 40, 60)
        for _ in range(20):
            own = base.copy()
            own[rng.integers(0, 60, rng.integers(0, 14))] = rng.integers(0, 1 << 40)
            sets.append(np.unique(own).astype(np.uint64))
    region = jaccard_join.Region(sets, np.arange(len(sets)), 80)
    region.join()
    part = np.arange(len(sets))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            shared = len(np.intersect1d(a, b))
            if 100 * shared >= 80 * (len(a) + len(b) - shared):
                part[part == part[i]] = part[j]
    assert len(np.unique(part)) == len(np.unique(region.part)) == len({*zip(part, region.part)})


@pytest.mark.parametrize("percent", [60, 80, 85])
def test_linked_sets_share_a_rare_part(percent):
    rng = np.random.default_rng(8)
    levels = np.zeros(1 << jaccard_join.BUCKET_BITS, np.uint8)
    drawn = lambda n: np.unique(rng.integers(0, 1 << 64, n, dtype=np.uint64))
    for n in [*range(1, 70), 127, 128, 129, 500]:
        for share in np.linspace(0, 1, 6):
            a = drawn(n)
            gone = int(share * (100 - percent) * n // 100)  # from a; then as much is new in b as a link allows
            new = 100 * (n - gone) // percent - n
            b = np.unique(np.concatenate([a[rng.permutation(n)[gone:]], drawn(new)]))
            assert 100 * (n - gone) >= percent * (n + new)
            assert np.intersect1d(*(jaccard_join.rarest_parts(x, levels, percent) for x in (a, b))).size


def test_other_sets_hardly_ever_share_a_rare_part():
    # Any two of these sets have two shingles in common, and each shingle is in ten sets.
    rng = np.random.default_rng(9)
    known = np.unique(rng.integers(0, 1 << 64, 20_000, dtype=np.uint64))
    levels = np.zeros(1 << jaccard_join.BUCKET_BITS, np.uint8)
    keys = np.concatenate([jaccard_join.rarest_parts(np.sort(rng.choice(known, 200, replace=False)), levels, 80) for _ in range(1000)])
    assert len(keys) - len(np.unique(keys)) < 0.05 * len(keys)


def test_parity_bits_never_rule_out_a_link():
    rng = np.random.default_rng(6)
    ruled_out = 0
    for n in (1, 2, 5, 40, 64, 65, 130, 700):
        for kept in np.linspace(0, 1, 15):
            a = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
            b = np.unique(np.concatenate([a[: int(kept * n)], rng.integers(0, 1 << 63, int((1 - kept) * n * 1.3)).astype(np.uint64)]))
            shared = len(np.intersect1d(a, b))
            possible = jaccard_join.may_be_linked(jaccard_join.parity_bits(a), jaccard_join.parity_bits(b), len(a) + len(b), 80) if len(b) else False
            assert possible or 100 * shared < 80 * (len(a) + len(b) - shared)
            ruled_out += not possible
    assert ruled_out > 60


def test_whitening(spark):
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((500, 12)) * np.linspace(2, 0.3, 12) + 1
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, vectors[3].tolist()), (501, None), (502, [float("nan")] * 12), (503, [None] * 12), (504, [1.0]), (505, []), (506, [1e300] * 12)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, component int").repartition(5)
    found = whitening.whitened_vectors(table).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(256 * np.vstack([vectors, vectors[3]])).astype(int)
    distinct = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    wanted = (x - distinct.mean(0)) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    got = found["whitened"].to_numpy().reshape(-1, 4)
    assert np.abs(got * np.sign((got * wanted).sum(0)) - wanted).max() < 1e-9
    assert found["deviation"].map(int).tolist() == np.repeat(((len(distinct) * x - distinct.sum(0)) ** 2).sum(1), 4).tolist()
    assert np.allclose(found["explained"][:4], values[:-5:-1] / values.sum(), rtol=1e-12) and (found["identity_error"] < 1e-12).all() and (found["n"] == len(distinct)).all()
    for few in ("false", "vec_id = 501", "vec_id = 1"):
        assert whitening.whitened_vectors(table.where(few)).count() == 0
    # Three different vectors span two components.
    assert whitening.whitened_vectors(table.where("vec_id < 3")).count() == 6


@pytest.mark.parametrize("values", [[5, 5, 5, 0, 0, 0], [1, 1, 1], [1] + [0] * 9, [3] * 6 + [0] * 80])
def test_components_with_equal_or_no_variance(values):
    matrix = np.diag(np.array(values, float))
    found, vectors = whitening.leading_components(lambda x: matrix @ x, len(values), 4)
    assert np.allclose(found, sorted(values, reverse=True)[:4], atol=1e-12) and np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]))
    assert np.allclose(matrix @ vectors, vectors * found)
