"""Whitening, conversation repair and sharding against brute force on small invented inputs."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwright.llm import bidiagonal, chat_repair, sharding, whitening


def matrices() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(3)
    turn, _ = np.linalg.qr(rng.normal(size=(30, 30)))
    return {
        "random": rng.normal(size=(40, 40)),
        "graded": np.diag(10.0 ** -np.arange(20)) @ rng.normal(size=(20, 20)),
        "low rank": rng.normal(size=(30, 3)) @ rng.normal(size=(3, 30)),
        "equal values": turn @ np.diag([5.0] * 3 + [4.0] * 6 + [1.0] * 21) @ turn.T,
        "near pairs": np.diag(np.abs(np.arange(21) - 10.0)) + np.eye(21, k=1) + np.eye(21, k=-1),
        "zero": np.zeros((4, 4)),
        "one": np.array([[3.0]]),
        "equal columns": np.ones((10, 10)),
    }


@pytest.mark.parametrize("name", matrices())
def test_singular_values_and_vectors(name):
    matrix = matrices()[name]
    expected = np.linalg.svd(matrix, compute_uv=False)
    scale = expected[0] or 1
    every = bidiagonal.squared_singular_values(*bidiagonal.bidiagonalise(matrix)[:2])
    assert np.allclose(np.sqrt(every), expected, atol=1e-14 * scale * len(matrix))
    values, vectors = bidiagonal.leading_directions(matrix, 8)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * values, atol=1e-13 * scale**2 * len(matrix))


def vectors_of(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector int").repartition(3)
    usable = table.where(whitening.usable(F.col("embedding")))
    grid = whitening.whole_grid(F.col("embedding"), 1024, 100_000)
    return whitening.common_length(usable.select("vec_id", grid.alias("vector")))


def test_whitening_equals_the_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(5)
    given = (rng.normal(size=(80, 6)) * [3, 2, 1, 0.5, 0.2, 0]).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(given)] + [(3, given[3].tolist(), 2)]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    vectors = vectors_of(spark, rows + [(100 + i, v, None) for i, v in enumerate(odd)])
    model = whitening.fit_whitening(vectors, 8)
    got = whitening.whiten(vectors, model).toPandas().sort_values("vec_id", kind="stable")

    x = np.floor(np.vstack([given[:4], given[3:]]).astype(float) * 1024).astype(np.int64) + 100_000
    centred = x * len(x) - x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (centred / len(x)) @ directions[:, :0:-1] / np.sqrt(values[:0:-1])
    told = got["whitened"].to_numpy(float).reshape(len(x), 6)
    assert model.count == len(x) == 81
    assert got["deviation"].tolist()[::6] == (centred**2).sum(axis=1).tolist()
    assert np.allclose(np.abs(told[:, :5]), np.abs(expected), atol=1e-9)
    assert np.isnan(told[:, 5]).all()  # the last component is the same everywhere
    assert np.allclose(model.variances / model.total_variance, values[::-1] / values.sum(), atol=1e-12)
    assert whitening.identity_error(vectors, model) < 1e-12


def test_whitening_merges_many_triangles_and_takes_no_vectors(spark):
    rows = [(i, [float(i % 7), float(i % 3)], 1) for i in range(200)]
    many, few = (vectors_of(spark, rows).repartition(n) for n in (70, 1))
    a, b = whitening.fit_whitening(many, 2), whitening.fit_whitening(few, 2)
    assert np.allclose(a.variances, b.variances, rtol=1e-12) and (a.sums == b.sums).all()
    assert whitening.fit_whitening(vectors_of(spark, [(1, None, 1)]), 2) is None


def sound(roles: str) -> bool:
    pairs = roles[1:] if roles.startswith("s") else roles
    return roles == "" or (pairs != "" and pairs == "ua" * (len(pairs) // 2))


def every_repair(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """The least (cost, letters) over all ways to edit each turn and to insert up to two turns anywhere."""
    best = None
    inserted = [()] + [(("I", r, 2),) for r in "ua"] + [(("I", a, 2), ("I", b, 2)) for a in "ua" for b in "ua"]
    edits = []
    for initial, fault in turns:
        more = int(fault == chat_repair.TRUNCATED)
        stays = [("K", initial, more), ("R", "u", 2 + more), ("R", "a", 2 + more)]
        edits.append([("D", "", 3)] + ([] if fault in (chat_repair.BLANK, chat_repair.DUPLICATE) else stays))
    for chosen in itertools.product(*edits):
        for gaps in itertools.product(inserted, repeat=len(turns) + 1):
            steps = [*itertools.chain(*((*gap, edit) for gap, edit in zip(gaps, chosen))), *gaps[-1]]
            found = sum(s[2] for s in steps), "".join(s[0] for s in steps)
            if (best is None or found < best) and sound("".join(s[1] for s in steps)):
                best = found
    return best


def test_cheapest_repair_equals_every_repair():
    kinds = [(initial, fault) for initial in ("s", "u", "a", "x") for fault in (0, 1, 3)]
    cases = [list(c) for n in range(3) for c in itertools.product(kinds, repeat=n)]
    rng = random.Random(2)
    for turns in cases + [rng.choices(kinds, k=3) for _ in range(12)]:
        parse = chat_repair.Parse()
        for turn in turns:
            parse.add(*turn)
        assert parse.cheapest() == every_repair(turns), turns


def test_repaired_conversations(spark):
    """The turns are made up; each conversation shows one kind of damage."""
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "system", "Be kind."), (2, 3, "assistant", "Yes."), (2, 3, "assistant", "Yes."),
        (3, None, "user", None), (3, 5, "user", "no end"), (3, 6, None, "Fine."),
        (None, 1, "user", " \n"),
        (5, 1, "user", "Why? \n"), (5, 2, "assistant", "So."), (5, 3, "user", "Why?"),
    ]  # fmt: off
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, place string")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, None, 4, 5)], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in chat_repair.repair_digests(table, ids).collect()}

    def digest(*lines: str) -> str:
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest("user:Hi.", "assistant:Hello!")),
        2: (2, 0, 1, 0, 2, 5, "KIKD", digest("system:Be kind.", "user:", "assistant:Yes.")),
        3: (0, 1, 0, 1, 2, 6, "DKR", digest("user:no end", "assistant:Fine.")),
        None: (0, 1, 0, 0, 0, 3, "D", digest("")),
        4: (0, 0, 0, 0, 0, 0, "", digest("")),
        5: (0, 0, 0, 0, 0, 2, "KKKI", digest("user:Why? \n", "assistant:So.", "user:Why?", "assistant:")),
    }


def test_a_long_conversation_is_parsed_in_little_time():
    parse = chat_repair.Parse()
    for k in range(20_000):
        parse.add("ua"[k % 2], chat_repair.DUPLICATE if k % 10 == 3 else chat_repair.SOUND)
    cost, edits = parse.cheapest()
    assert cost == 2_000 * 3 + 2_000 * 2 and len(edits) == 22_000


def sharded(spark, sizes_and_links, shards=4):
    rows = [(i, size, links) for i, (size, links) in enumerate(sizes_and_links)]
    table = spark.createDataFrame(rows, "id long, size long, links array<string>").repartition(3)
    got = sharding.with_slots(sharding.balanced_shards(table, shards)).toPandas()
    assert sorted(got["id"]) == list(range(len(rows)))
    for _, group in got.groupby("shard"):
        assert sorted(group["slot"]) == list(range(len(group)))
    links = [(shard, link) for i, shard in zip(got["id"], got["shard"]) for link in rows[i][2] or [] if link]
    return got.groupby("shard")["size"].sum(), links


def test_linked_rows_lie_together_in_even_shards(spark):
    rng = random.Random(1)
    rows = [(rng.randint(1, 40), [f"g{i // 5}"]) for i in range(2_000)]
    rows += [(rng.randint(1, 40), rng.choice([None, [], [None], [f"own {i}"]])) for i in range(2_000)]
    loads, links = sharded(spark, rows)
    assert len(loads) == 4 and loads.max() < 1.03 * loads.min()
    cut_groups = sum(len({s for s, _ in g}) > 1 for _, g in itertools.groupby(sorted(links, key=lambda x: x[1]), lambda x: x[1]))
    assert cut_groups <= 0.02 * 2_400


def test_a_group_larger_than_a_shard_fills_few(spark):
    rows = [(10, ["hot"])] * 2_000 + [(10, [f"g{i // 2}"]) for i in range(1_000)] + [(10, None)] * 1_000
    loads, links = sharded(spark, rows, 8)
    assert len(loads) == 8 and loads.max() < 1.05 * loads.min()
    hot = [shard for shard, link in links if link == "hot"]
    together = sum(hot.count(s) ** 2 for s in set(hot))
    assert together > 0.8 * 4 * 500**2  # four full shards would give all of it; an even spread half


def test_chained_links_and_odd_tables(spark):
    chain = [(5, [f"c{i}", f"c{i + 1}"]) for i in range(400)] + [(5, None)] * 2_000
    loads, links = sharded(spark, chain)
    order = sorted(links, key=lambda x: x[1])
    cut_links = sum(a[0] != b[0] for a, b in zip(order, order[1:]) if a[1] == b[1])
    assert loads.max() < 1.03 * loads.min() and cut_links < 200  # three quarters of 399 at random
    assert sharded(spark, [(9, None)])[0].tolist() == [9]
    assert len(sharded(spark, [])[0]) == 0
    assert sorted(sharded(spark, [(1_000, ["a"]), (1_000, ["a"]), (3, None), (4, None)])[0]) == [3, 4, 1_000, 1_000]


def test_quotas_keep_all_shards_within_capacity():
    rng = np.random.default_rng(0)
    for _ in range(50):
        loads = rng.uniform(0, 10, 6)
        capacity = loads.max() * 1.01
        wanted = rng.uniform(0, 1, (6, 6)) * loads[:, None] / 3
        np.fill_diagonal(wanted, 0)
        allowed = sharding.quotas(wanted, loads, capacity)
        assert (allowed <= wanted).all()
        assert (loads + allowed.sum(axis=0) - allowed.sum(axis=1) <= capacity * 1.001).all()
