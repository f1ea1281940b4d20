"""The corpus operators against brute force, on small made-up texts with nulls, repeats and odd characters."""

import hashlib
import os
import re
import textwrap
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm import bpe, exact_dedup, licences, near_dedup, neighbours, packing, quality, records, repeats, suffix_tree, suffixes
from ledgerlake.llm.jobs import every_nth, tokenizer_file
from ledgerlake.llm.tables import gathered_by, stored, stored_by

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ri", "so") for b in ("", "ta", "ve", "xo", "zu", "ña")]


def sentence(seed, n):
    """Made-up text for the tests."""
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


PASSAGE = sentence(99, 70)
TEXTS = [
    None, "", " \n\t", "one", "one", sentence(1, 300), sentence(1, 300), sentence(1, 299) + " end", sentence(2, 60) + " " + PASSAGE, PASSAGE + "\n" + sentence(3, 80), "ab" * 400,
    "İstanbul É don't 12 ½ <|endoftext|> 日本語 \x1c x", sentence(5, 4000), "Released under the MIT License.\n" + sentence(6, 9),
]
# An extra column named like one of a result, and a row that is there twice.
ROWS = [(i, text, "kept") for i, text in enumerate(TEXTS)] + [(5, TEXTS[5], "kept")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, digest string").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_exact_duplicates(docs, none):
    found = exact_dedup.exact_duplicates(docs).collect()
    texts = [(i, t or "") for i, t, _ in ROWS]
    assert len(found) == len(ROWS) and exact_dedup.exact_duplicates(none).count() == 0
    for row in found:
        same = [i for i, t in texts if t == dict(texts)[row.doc_id]]
        assert (row.keep_id, row.group_size, row.text_sha256) == (max(same), len(same), hashlib.sha256(dict(texts)[row.doc_id].encode()).hexdigest())
    assert sum(r.kept for r in found) == len({t for _, t in texts})
    assert exact_dedup.keep_one_copy(docs).count() == len({t for _, t in texts})


def test_texts_of_a_history_are_repeats(spark, docs):
    index = exact_dedup.build_index(exact_dedup.digest_table(docs.where("doc_id = 3")))
    found = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.exact_duplicates(docs.where("doc_id in (4, 10)"), index).collect()}
    assert found == {4: (3, False), 10: (10, True)}


def test_near_duplicates(docs, none):
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for i, t, _ in ROWS if i != 11}
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs.where("doc_id != 11")).collect()}
    for i, own in sets.items():
        near = [j for j, other in sets.items() if own and 100 * len(own & other) >= 80 * len(own | other)]
        assert (found[i].n_shingles, found[i].component_id) == (len(own), min([i, *near]))
    assert near_dedup.near_duplicates(none).count() == 0
    kept = near_dedup.keep_one_of_each(docs.withColumn("dropped_id", F.lit(5)).where("doc_id != 11"))
    assert kept.columns == [*docs.columns, "dropped_id"] and kept.select("doc_id").distinct().count() == sum(r.kept for r in {i: r for i, r in found.items()}.values())


def test_near_duplicates_in_crowded_bands(spark, monkeypatch):
    # Made-up copies of a few texts with more and more changes: different sets share bands, and small blocks part them.
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 8)
    texts = []
    for i in range(120):
        words = sentence(i % 4, 60).split()
        for at in np.random.default_rng(i).integers(0, 60, i // 30):
            words[at] = f"new{i}"
        texts.append((i, " ".join(words)))
    sets = {i: {tuple(w[k : k + 3]) for k in range(len(w) - 2)} for i, t in texts for w in [t.split()]}
    root = {i: i for i in sets}
    for _ in range(9):
        root = {i: min(root[j] for j in sets if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])) for i in sets}
    found = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), shingle_words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}


def test_a_large_group_of_similar_texts_makes_few_rows(spark, monkeypatch):
    # Made-up copies that share about 68% of their shingles: all look alike, hardly any are linked.
    counts = {}

    def counted(df, purpose):
        found = stored(df, purpose)
        counts[purpose] = found.count()
        return found

    monkeypatch.setattr(near_dedup, "stored", counted)
    texts = []
    for i in range(400):
        words = [f"w{k}" for k in range(200)]
        for at in np.random.default_rng(i).choice(20, 4, replace=False):
            words[10 * at + i % 5] = f"new{i}"
        texts.append((i, " ".join(words)))
    found = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert found.where("kept").count() > 300
    assert max(counts.values()) < 60 * len(texts), counts


def test_suffix_arrays():
    rng = np.random.default_rng(4)
    for _ in range(300):
        s = rng.integers(0, rng.integers(2, 6), rng.integers(1, 40))
        assert suffixes.suffix_array(s).tolist() == sorted(range(len(s)), key=lambda i: s.tolist()[i:])


@pytest.mark.parametrize("most", [repeats.SHARED_SEGMENTS, 1])
def test_repeated_strings_go(docs, none, most, monkeypatch):
    monkeypatch.setattr(repeats, "SHARED_SEGMENTS", most)
    n = repeats.LENGTH
    # Made-up runs of one byte, each length once; the run of n bytes repeats in the longer ones only.
    lines = [(20, "-" * n), (21, "-" * (n + 30)), (22, sentence(7, 50) + "-" * (n + 75) + sentence(8, 50)), (23, "=" * (n + 1)), (24, "." * n), (25, "=" * (n + 9) + "." * (n - 1))]
    docs = docs.unionByName(docs.sparkSession.createDataFrame([(i, t, "kept") for i, t in lines], docs.schema))
    data = [(i, (t or "").encode()) for i, t, _ in ROWS] + [(i, t.encode()) for i, t in lines]
    times = Counter(x[k : k + n] for _, x in data for k in range(len(x) - n + 1))
    found = {r.doc_id: r for r in repeats.without_repeats(docs).collect()}
    for i, x in data:
        gone = np.zeros(len(x), bool)
        for k in range(len(x) - n + 1):
            gone[k : k + n] |= times[x[k : k + n]] > 1
        assert (found[i].n_bytes, found[i].n_removed, bytes(found[i].kept)) == (len(x), gone.sum(), bytes(np.frombuffer(x, np.uint8)[~gone]))
    assert repeats.remove_repeats(docs).columns == docs.columns and repeats.without_repeats(none).count() == 0


def test_packing(docs, none):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    distinct = docs.dropDuplicates(["doc_id"])
    rows = packing.pack_documents(distinct, tokenizer_file("byte_bpe_50k.json"), 2).collect()
    for i, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert sum(r.length for r in pieces) == len(ids) and all(r.length == 1024 for r in pieces[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in pieces)
    for number in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == number), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
    assert len({r.sequence_id for r in rows}) <= -(-sum(r.length for r in rows) // 1024) + 1
    assert packing.pack_documents(none, tokenizer_file("byte_bpe_50k.json"), 2).count() == 0


def test_bpe_and_records(spark, docs, none, tmp_path):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    expected = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    for r in bpe.encode_and_decode(docs, tokenizer_file("word_bpe_49k.json")).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == expected[r.doc_id]
        assert r.decoded == library.decode(expected[r.doc_id], skip_special_tokens=False)
    folder = os.path.join(tmp_path, "records")
    records.write_records(docs, tokenizer_file("word_bpe_49k.json"), 1, folder)
    index = records.index_records(spark, folder)
    at = 0
    for r in index.orderBy("start").collect():
        assert (r.start, r.n_tokens) == (at, len(expected[r.doc_id]) + 1)
        at += r.n_tokens
    kept = spark.read.parquet(f"{folder}/index")  # the index stays beside the records
    assert kept.count() == len(ROWS)
    some = records.read_records(spark, folder, kept.where("doc_id in (3, 8)")).collect()
    assert {r.doc_id: r.ids for r in some} == {i: [*expected[i], 1] for i in (3, 8)}
    assert records.record_round_trip(none, tokenizer_file("word_bpe_49k.json"), 1).count() == 0


def test_licences(spark, none):
    mit = "Copyright (c) 2020 A. Nobody\n\n" + licences.LICENCES["MIT"].upper().replace(",", " ;").replace("SUBLICENSE", "SUB-LICENSE")
    found = licences.scan_licences(spark.createDataFrame([(1, mit), (2, TEXTS[13]), (3, None), (3, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.doc_id, r.licence, r.notices) for r in found] == [(1, "MIT", []), (2, None, ["MIT"]), (3, None, []), (3, None, [])]
    assert licences.scan_licences(none).count() == 0


def test_entire_texts_of_longer_licences(spark):
    read = lambda name: (licences.TEXTS_DIR / f"{name}.txt").read_text()
    header = next(iter(licences.HEADERS))
    apache = read("Apache-2.0")
    texts = [
        (apache.upper(), "Apache-2.0", ["Apache-2.0"]), (apache[: apache.index("APPENDIX")], "Apache-2.0", []), (read("GPL-3.0-only"), "GPL-3.0-only", []), (read("LGPL-2.1-only"), "LGPL-2.1-only", []),
        (read("MPL-2.0"), "MPL-2.0", []), ("BSD 3-Clause License\n\nCopyright (c) 2020, A. Nobody\n\n" + read("BSD-3-Clause"), "BSD-3-Clause", []), ("MIT License\n\n" + licences.LICENCES["MIT"], "MIT", []),
        ("# " + header.replace("\n", "\n# ") + "\n" + sentence(6, 9), None, ["Apache-2.0"]),
    ]
    table = spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(texts)], "doc_id long, text string")
    found = licences.scan_licences(table).orderBy("doc_id").collect()
    assert [(r.licence, r.notices) for r in found] == [(name, notices) for _, name, notices in texts]


def test_licences_are_found_however_lines_are_broken(spark):
    texts, rows = licences.licence_texts(), []
    for text, name in texts:
        paragraphs = [" ".join(x.split()) for x in re.split(r"\n[ \t]*\n", text)]
        wrapped = "\n\n".join(textwrap.fill(x, 60, break_long_words=False, break_on_hyphens=False) for x in paragraphs)
        rows += [(len(rows) + k, name, form) for k, form in enumerate((text, "\n\n".join(paragraphs), wrapped, "Copyright 2021 A. Nobody\nand others\n\n" + wrapped))]
    table = spark.createDataFrame(rows, "doc_id long, name string, text string")
    found = licences.scan_licences(table).join(table, "doc_id").collect()
    assert {(r.name, r.doc_id) for r in found if r.licence != r.name} == set() and len(found) == len(rows)
    # A licence with a changed word is none.
    changed = spark.createDataFrame([(1, texts[0][0].replace("free of charge", "for a charge"))], "doc_id long, text string")
    assert licences.scan_licences(changed).first().licence is None


def test_language_model(docs, none):
    held = every_nth("doc_id", 10, 0)
    found = suffix_tree.score_documents(docs, held).collect()
    tokens = {i: [*(t or "").lower().split(), None] for i, t, _ in ROWS if i not in (2, 11)}
    assert len(found) == len(ROWS) and all(r.n_tokens == len(tokens[r.doc_id]) for r in found if r.doc_id in tokens)
    copied = next(r for r in found if r.doc_id == 6)
    assert copied.score > copied.base_score and all(np.isfinite(r.score) for r in found)
    assert suffix_tree.score_documents(none, held).count() == 0


def log_chances(texts, learned, longest):
    """For each text its base score and its score, from plain counts of all sequences of words."""
    tokens = {i: [*(t or "").lower().split(), None] for i, t in texts.items()}
    seen = Counter(tuple(t[a : a + n]) for i, t in tokens.items() if i in learned for n in range(1, longest + 2) for a in range(len(t) - n + 1))
    total, distinct = sum(c for s, c in seen.items() if len(s) == 1), sum(len(s) == 1 for s in seen)
    followers = defaultdict(list)
    for s in seen:
        followers[s[:-1]].append(s[-1])

    @cache
    def known(s):
        return seen[s] >= suffix_tree.LEAST_COUNT and (len(s) == 1 or known(s[1:]) and possible(s[:-1]))

    @cache
    def possible(context):
        return known(context) and (len(context) == 1 or state(context[1:]) > 0)

    @cache
    def state(context):
        """What a context leaves to its suffix; 0 if it is no state."""
        own = {w: (seen[*context, w] - suffix_tree.DISCOUNT) / seen[context] for w in followers[context] if known((*context, w))} if possible(context) else {}
        if not own:
            return 0
        lower = {w: chance(context[1:], w) for w in own}
        gain = sum(seen[*context, w] * np.log(p / lower[w]) for w, p in own.items())
        others = seen[context] - sum(seen[*context, w] for w in own)
        rest = max(1 - sum(own.values()), 1e-9)
        gain += others * np.log(rest / max(1 - sum(lower.values()), 1e-9))
        return rest if gain >= suffix_tree.DIVERGENCE else 0

    @cache
    def chance(context, word):
        if not context:
            return (seen[word,] + suffix_tree.PRIOR) / (total + suffix_tree.PRIOR * (distinct + 1))
        lower = chance(context[1:], word)
        if not state(context):
            return lower
        own = (seen[*context, word] - suffix_tree.DISCOUNT) / seen[context] if known((*context, word)) else 0
        return own + state(context) * lower

    scores = lambda t, n: sum(np.log10(chance(tuple(t[max(0, k - n) : k]), w)) for k, w in enumerate(t))
    return {i: (scores(t, 0), scores(t, longest)) for i, t in tokens.items()}


@pytest.mark.parametrize("batches", [1, 5])
def test_language_model_equals_plain_counts(spark, batches):
    # Made-up text of a few hundred phrases, so that longer contexts tell something.
    rng = np.random.default_rng(8)
    phrases = [sentence(seed, 5) for seed in range(40)]
    texts = {i: " ".join(rng.choice(phrases, 30)) for i in range(60)} | {60: None, 61: "", 62: "KA ka " * 30, 63: "never seen"}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(batches)
    found = {r.doc_id: r for r in suffix_tree.score_documents(table, F.col("doc_id") % 10 == 3, longest_context=3).collect()}
    expected = log_chances(texts, {i for i in texts if i % 10 != 3}, 3)
    assert len(found) == len(texts)
    np.testing.assert_allclose([found[i].base_score for i in texts], [expected[i][0] for i in texts], rtol=1e-9)
    np.testing.assert_allclose([found[i].score for i in texts], [expected[i][1] for i in texts], rtol=1e-5)
    shorter = suffix_tree.score_documents(table, F.col("doc_id") % 10 == 3, longest_context=1).where("held_out").agg(F.sum("score")).first()[0]
    assert sum(r.score for r in found.values() if r.held_out) > shorter


def test_rare_sequences_of_a_large_corpus_are_kept(spark):
    # Made-up text: six documents share a phrase among 1.2 million other words.
    phrase = "the quiet heron waits"
    rows = [(i, f"{sentence(i, 20_000)} {phrase if i % 10 == 1 else ''}") for i in range(1, 61)] + [(100, phrase), (101, "heron quiet waits the")]
    found = {r.doc_id: r for r in suffix_tree.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 100).collect()}
    total = found[100].train_tokens
    assert np.isclose(found[100].base_score, found[101].base_score) and found[100].score > found[101].score + 9
    # Every follower in the phrase comes after its context alone, 6 times of 6.
    words = {"the": 6, "quiet": 6, "heron": 6, "waits": 6, None: 60}
    chance = {w: (n + suffix_tree.PRIOR) / (total + suffix_tree.PRIOR * (len(WORDS) + 6)) for w, n in words.items()}
    own = (6 - suffix_tree.DISCOUNT) / 6
    assert np.isclose(found[100].score, np.log10(chance["the"]) + sum(np.log10(own + (1 - own) * chance[w]) for w in ("quiet", "heron", "waits", None)))


def test_quality_rules(spark, none):
    # Made-up labels: shouted text is bad.
    rows = [(i, sentence(i, 40) if i % 2 else sentence(i, 40).upper().replace(" ", "!! "), i % 2) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality.score_quality(table.drop("quality"), table, every_nth("doc_id", 4, 2))
    assert all(r.predicted == r.doc_id % 2 for r in scored.where("held_out").collect())
    assert quality.keep_good(table, table).count() == 100
    assert quality.score_quality(none, table, every_nth("doc_id", 4, 2)).count() == 0


def test_quality_scores_do_not_depend_on_neighbours(spark):
    texts = ["one two", "two three", "three three", None, "", "Two two!", "x" * 50] * 3
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    results = []
    for rows in (table.coalesce(1), table.repartition(7), table.orderBy(F.desc("doc_id")).coalesce(1)):
        results.append(sorted(quality.with_statistics(rows).select("row.doc_id", *quality.STATISTICS).collect()))
    assert results[0] == results[1] == results[2]
    assert [r.repeated_words for r in results[0][:3]] == [0.0, 0.0, 0.5]


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((400, 8))
    vectors[7] = vectors[9] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [0.0] * 8), (1000, [float("nan")] * 8), (1050, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where(F.col("vec_id") % 50 == 0)).collect()
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for i in range(0, 400, 50):
        near = units @ units[i]
        near[i] = -2
        own = [r.vec_id for r in sorted((r for r in found if r.query_id == i), key=lambda r: r.rank)]
        hits += len({*own} & {*np.argsort(-near, kind="stable")[:5].tolist()})
        assert i != 50 or own[:2] == [7, 9]
    assert len(found) == 40 and hits >= 36
    assert neighbours.nearest_neighbours(table.where("false"), table.where("false")).count() == 0


def test_queries_are_compared_in_blocks(spark, monkeypatch):
    vectors = np.random.default_rng(5).standard_normal((400, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    whole = neighbours.nearest_neighbours(table, table).collect()
    compare = neighbours.nearest_in_block

    def limited(queries, rows, k):
        assert len(queries) < 150 and len(rows) < 150
        return compare(queries, rows, k)

    monkeypatch.setattr(neighbours, "nearest_in_block", limited)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)
    assert len(whole) == 2000 and sorted(neighbours.nearest_neighbours(table, table).collect()) == sorted(whole)


def test_rows_gathered_in_steps_stay_with_their_key(spark):
    batches = stored_by(spark.range(20).selectExpr("id as batch"), "batch", "batches")
    with gathered_by(spark, "of_batch", "answers") as add:
        for step in range(3):
            answers = add(spark.range(40).selectExpr("id % 20 as of_batch", f"{step} as step"))
    count = lambda left, right: left.assign(n=len(right))
    found = batches.groupBy("batch").cogroup(answers.groupBy("of_batch")).applyInPandas(count, "batch long, n long")
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [(i, 6) for i in range(20)]
