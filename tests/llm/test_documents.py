"""Operators over documents against brute force, on small rows that hold every odd case.

All texts are invented for the tests.
"""

from __future__ import annotations

import hashlib
import random
import sys
import zlib
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cartwright.llm import bpe, fingerprint, line_dedup, mixing, near_dedup, quality, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, size long, row string"
BLANKS = " \t\n\x0b\f\r"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeilmnorst", k=rng.randint(2, 9))) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Copies, near copies, shared lines, nulls, repeated rows, no words at all and one very long text."""
    long = words(1, 200)
    near = long.rsplit(" ", 1)[0] + " changed"
    texts = [None, "", "   \n ", "one two", long, long, near, words(2, 30_000), "é " * 40, "a\n\nB \nb\n" + long]
    texts += [f"Shared Line\n{words(k, 30)}\n shared line " for k in range(10, 24)]
    texts += [f"{words(k, 3)} you idiotic fool" for k in range(40, 60)]
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 4}", i, 0.5, 3, "x") for i, t in enumerate(texts)]
    return [*rows, rows[4], rows[10], (None, long, None, None, None, None, None, None), (None, None, *[None] * 6)]


@pytest.fixture(scope="module")
def rows():
    return odd_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark, rows):
    toxic = [(r[0], int("idiotic" in (r[1] or "")), 1) for r in rows if r[0] is not None]
    return spark.createDataFrame([*toxic, (None, 1, 1), (3, None, None)], "doc_id long, toxic int, quality int")


def test_frequent_lines_go_everywhere(docs, rows):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))

    distinct = {(r[0], r[1]) for r in rows}
    shown = Counter(k for _, t in distinct for k in {key(x) for x in (t or "").split("\n")} if k)
    expected = []
    for doc_id, text, *_ in rows:
        kept = [x for x in (text or "").split("\n") if shown[key(x)] < 10]
        expected.append((doc_id, None if text is None else "\n".join(kept)))
    got = [(r["doc_id"], r["text"]) for r in line_dedup.deduplicate_lines(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("partitions", [1, 7])
def test_a_line_split_over_partitions_is_counted_whole(spark, partitions):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        shared = spark.range(9, 40).select(F.col("id").alias("doc_id"), F.lit("same").alias("text"))
        few = spark.range(9).select("id", F.lit("rare"))
        assert line_dedup.keep_bitmaps(shared.union(few)).count() == 31
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def exact_components(rows: list[tuple]) -> dict[int, int]:
    sets = {}
    for doc_id, text, *_ in rows:
        tokens = (text or "").encode().lower().split()
        if doc_id is not None:
            sets[doc_id] = {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))} if tokens else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    return component


def test_near_duplicates_match_all_pairs(docs, rows):
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert got.pop(None) is None
    assert got == exact_components(rows)


def test_large_nodes_branch_and_lose_no_group(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_SETS", 8)
    base = words(5, 300).split()
    texts = [(i, " ".join([*base[:i], f"new{i}", *base[i + 1 :]])) for i in range(60)]
    groups = near_dedup.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r["component_id"] for r in groups.collect()} == {0}


def test_pairs_meet_among_many_texts_that_share_most_words(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_SETS", 8)
    base, rng, texts = words(6, 200).split(), random.Random(9), []
    for i in range(1_000):
        own = list(base)
        for k in range(7):
            own[rng.randrange(28 * k, 28 * k + 20)] = f"own{i}x{k}"
        texts.append((i, " ".join(own)))
        if i < 200:
            at = rng.randrange(20, 160)
            texts.append((1_000 + i, " ".join([*own[:at], *(f"twin{i}x{k}" for k in range(9)), *own[at + 9 :]])))
    groups = near_dedup.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"))
    got = {r["doc_id"]: r["component_id"] for r in groups.collect()}
    assert {i for i in range(1_000) if got[i] != i} == set()
    assert sum(got[1_000 + i] == i for i in range(200)) >= 198


def test_pairs_meet_among_texts_of_one_template_that_do_not_link(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_SETS", 40)
    base, texts = words(7, 400).split(), []
    for i in range(600):
        # Eight own words of five shingles each: any two texts are alike by 0.82, twins by 0.86 or more.
        own = list(base)
        for k in range(8):
            own[50 * k + 20] = f"own{i // 2 if k < 3 and i < 200 else i}x{k}"
        texts.append((i, " ".join(own)))
    groups = near_dedup.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"))
    got = {r["doc_id"]: r["component_id"] for r in groups.collect()}
    assert got == {i: i - i % 2 if i < 200 else i for i in range(600)}


def test_one_of_each_group_stays(docs, rows):
    kept = near_dedup.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    component = exact_components(rows)
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(i for i in component if component[i] == i)
    assert ids.count(None) == 2


def test_texts_that_share_an_id_are_grouped_each_by_itself(spark):
    a, b = words(11, 100), words(12, 100)
    texts = [(1, a), (2, b), (5, a + " end"), (5, b + " end"), (5, words(13, 100)), (7, words(14, 90)), (7, words(15, 90))]
    data = spark.createDataFrame(texts, "doc_id long, text string")
    got = near_dedup.near_duplicate_groups(data).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in got) == [(1, 1), (2, 2), (5, 1), (5, 2), (5, 5), (7, 7), (7, 7)]
    kept = near_dedup.without_near_duplicates(data).collect()
    assert sorted(map(tuple, kept)) == sorted(texts[k] for k in (0, 1, 4, 5, 6))


def test_corpus_keeps_one_of_texts_alike_by_four_fifths(spark):
    base = words(8, 200).split()
    # 16 of 196 shingles differ: alike by 0.849.
    other = [f"new{i}" if i in (40, 80, 120) else w for i, w in enumerate(base)]
    other[-1] = "end"
    texts = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(other))], "doc_id long, text string")
    assert near_dedup.without_near_duplicates(texts).count() == 2
    assert [r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, texts, "").collect()] == [1]
    assert near_dedup.tree_count(80) > near_dedup.tree_count(85)


@pytest.mark.parametrize("slice_documents", [mixing.SLICE_DOCUMENTS, 100])
def test_mix_meets_targets(spark, monkeypatch, slice_documents):
    monkeypatch.setattr(mixing, "SLICE_DOCUMENTS", slice_documents)
    rows = [(i, "w " * (1 + i % 40), f"s{i % 7}" if i % 3 else None) for i in range(6_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    got = mixing.with_copies(sized).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        assert 0 <= r["copies"] <= 2
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    expected, open_sources, left = {}, set(order), 1.5 * sum(sizes.values())
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if level * weight[s] > 2 * sizes[s]}
        expected |= {s: 2 * sizes[s] if s in full else level * weight[s] for s in full or open_sources}
        left -= sum(2 * sizes[s] for s in full)
        open_sources = open_sources - full if full else set()
    for source in order:
        assert target[source] == pytest.approx(expected[source])
        assert taken[source] == pytest.approx(target[source], rel=0.02)
    assert mixing.mix(docs).count() == sum(r["copies"] for r in got)


def test_mix_is_native_and_repeatable(docs):
    once, again = (sorted(map(str, mixing.mix(d).collect())) for d in (docs, docs.repartition(5)))
    assert once == again and mixing.mix(docs).columns == docs.columns
    plan = mixing.mix(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_tokens_equal_the_tokenizers_library(docs, rows):
    path = bpe.default_vocabulary()
    automaton, library = bpe.TokenAutomaton.from_file(path), Tokenizer.from_file(path)
    rng = random.Random(4)
    texts = ["".join(rng.choices("aab the'sll 12\n\t é漢!<|endoftext|>", k=rng.randint(0, 60))) for _ in range(3_000)]
    for text in [*texts, "<|endoftext|> a<|endoftext|>", "a" * 5_000, "  x   ", " \n y"]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert automaton.encode(text) == ids, text
        assert automaton.decode(ids) == text
    expected = []
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), text or "")]
        expected.append((doc_id, len(ids), *digests))
    assert sorted(map(tuple, bpe.token_digests(docs).collect()), key=str) == sorted(expected, key=str)


def test_texts_of_many_rare_words_are_encoded_in_little_memory():
    path = bpe.default_vocabulary()
    automaton = bpe.TokenAutomaton.from_file(path)
    text = " ".join(map("".join, product(["ba", "che", "dil", "fo", "gur", "ham", "ni", "zet"], repeat=6)))
    assert automaton.encode(text) == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    caches = [automaton.first, automaton.first.old, automaton.later, automaton.later.old]
    held = sum(sys.getsizeof(c) + sum(sys.getsizeof(k) + sys.getsizeof(v) for k, v in c.items()) for c in caches)
    assert held < 40 << 20


def test_words_with_shared_endings_are_encoded_with_few_lookups():
    class Counted(dict):
        asked = 0

        def get(self, *key):
            self.asked += 1
            return super().get(*key)

    path = bpe.default_vocabulary()
    automaton = bpe.TokenAutomaton.from_file(path)
    automaton.ids = Counted(automaton.ids)
    rare = list(map("".join, product(["ba", "che", "dil", "fo", "gur", "ham", "ni", "zet"], repeat=5)))
    text = " ".join(rare)
    assert automaton.encode(text) == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert automaton.ids.asked < 15 * len(rare)


def test_frequent_words_stay_remembered_among_many_rare_ones():
    automaton = bpe.TokenAutomaton.from_file(bpe.default_vocabulary())
    automaton.encode("a frequentword\nand a frequentword")
    automaton.encode(" ".join(map("".join, product(["ba", "che", "dil", "fo", "gur", "ham", "ni", "zet"], repeat=6))))
    assert "frequentword" in automaton.later


def test_toxicity_finds_held_out_insults(spark):
    """Insults and texts are made up; only two thirds of the ids may teach."""
    insults = ["moronix", "scumbag", "idiotic"]
    rows = [(i, words(i, 30) + (" " + insults[i % 3] if i % 4 == 0 else "")) for i in range(900)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 900)], "doc_id long, toxic int")
    scores = toxicity.with_decision(docs, toxicity.fit_from_labels(docs, labels).scorer()("text"), toxicity.TOXIC)
    for r in scores.collect():
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1)
        assert 0 <= r["score"] <= 1
        assert r["predicted"] == int(r["doc_id"] < 900 and r["doc_id"] % 4 == 0)


def test_quality_separates_junk(spark):
    good = [(i, f"{words(i, 60)}. {words(-i, 20)}.", 1) for i in range(1, 300)]
    junk = [(i, " ".join(f"{w}###" for w in words(i, 50).split()), 0) for i in range(300, 400)]
    data = spark.createDataFrame([*good, *junk], "doc_id long, text string, label int")
    rows = data.withColumn("statistics", F.arrow_udf(quality._statistics, "array<double>")("text")).cache()
    model = quality.fit_quality(rows.where("doc_id % 3 > 0"))
    told = rows.withColumn("score", quality.scorer(model)("statistics")).where("doc_id % 3 = 0")
    assert told.where("(score >= 0.5) != (label = 1)").count() == 0


def test_fingerprints_follow_the_text(spark):
    signatures = fingerprint.SpotSignatures()
    text = " the ".join(words(k, 4) for k in range(200))
    near, far = text.replace(words(3, 4), "changed here"), words(9_999, 500)
    a, b, c = map(signatures.of, (text, near, far))
    assert fingerprint.likeness(a, b) > 0.9 > 0.1 > fingerprint.likeness(a, c)
    exact = len(set(a.tolist()) & set(b.tolist())) / len(set(a.tolist()) | set(b.tolist()))
    assert fingerprint.likeness(a, b) == fingerprint.likeness(a, b, 0.8) == pytest.approx(exact)
    assert fingerprint.likeness(a, a[: len(a) // 2], 0.8) == 0 and fingerprint.likeness(a[:0], a[:0]) == 1
    versions = spark.createDataFrame([(1, None, "", "x"), (2, text, near, far)], "id int, text string, edited string, next_text string")
    got = {r["id"]: r for r in fingerprint.compare_versions(versions).collect()}
    assert got[1]["fingerprint"] == "" and got[1]["near_edited"] == 1 and got[1]["near_next"] == 0
    assert got[2]["fingerprint"] == fingerprint.as_text(a)


def exact_alike(rows: list[tuple], at_least: float) -> dict[int, int]:
    signatures = fingerprint.SpotSignatures()
    sets = {r[0]: set(signatures.of(r[1]).tolist()) for r in rows if r[0] is not None}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if common and common >= at_least * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("block", [500, 6])
def test_alike_groups_match_all_pairs(spark, rows, docs, monkeypatch, block):
    monkeypatch.setattr(fingerprint, "BLOCK_SETS", block)
    got = {r["doc_id"]: r["group_id"] for r in fingerprint.alike_groups(docs).collect()}
    assert got.pop(None) is None
    assert got == exact_alike(rows, 0.8)

    # Copies of one text with more and more of it replaced, so that many pairs lie near the bound.
    base = " the ".join(words(k, 4) for k in range(60)).split(" the ")
    edited = [(i, " the ".join([*(f"w{i}x{k} a b c" for k in range(i % 9)), *base[i % 9 :]])) for i in range(80)]
    found = fingerprint.alike_groups(spark.createDataFrame(edited, "doc_id long, text string"))
    assert {r["doc_id"]: r["group_id"] for r in found.collect()} == exact_alike(edited, 0.8)
    assert fingerprint.alike_groups(docs.limit(0)).count() == 0


def test_every_stage_takes_odd_and_empty_tables(spark, docs, empty, labels, tmp_path):
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        for given in (docs, empty):
            out = stage(spark, given, str(tmp_path))
            assert name == "tokens" or out.columns == docs.columns
            assert (out.count() == 0) == (given is empty)
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.where("text like '%idiotic%'").count() == 0
    assert kept.count() == docs.where("text is null or text not like '%idiotic%'").count()
