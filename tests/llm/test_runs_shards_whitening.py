"""Periodic runs, shards and whitening against brute force; reply chains of many turns."""

import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from roomrank.llm import chat, jobs, periodic_runs, sharding, whitening

DOCS = "doc_id long, text string, runs string, shard int"


def runs_by_hand(words):
    """Every run, by trying all periods at all places."""
    found = set()
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(24, 3 * period) and (at, end + period - at) not in {(s, n) for s, n, _ in found}:
                found.add((at, end + period - at, period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force(spark):
    draw, texts = random.Random(7), [None, "", " \t\n", "a", "A a " * 20, "a " * 24, "a " * 23, "x y z " * 9]
    for _ in range(150):
        words = []
        for _ in range(draw.randrange(1, 5)):
            unit = [f"w{draw.randrange(draw.choice([1, 2, 60]))}" for _ in range(draw.choice([1, 2, 5, 8, 9, 15, 16, 33]))]
            words += (unit * draw.choice([1, 3, 4, 20]))[: draw.randrange(1, 200)]
        texts.append(draw.choice([" ", "\n ", "\t"]).join(words))
    texts += texts[-3:]
    rows = [(k, text, "x", 1) for k, text in enumerate(texts)]
    found = {r["doc_id"]: r for r in periodic_runs.collapse_runs(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(found) == len(rows)
    for key, text, _, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        expected = runs_by_hand(words)
        assert [tuple(run) for run in found[key]["runs"]] == expected
        repeated = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert found[key]["text"] == " ".join(word for k, word in enumerate(words) if k not in repeated)


def test_one_long_text_with_long_periods():
    unit = np.random.default_rng(2).integers(0, 2**60, 70_000).astype(np.uint64)
    codes = np.concatenate([unit[:500], np.tile(unit, 4), np.zeros(200_000, np.uint64)])
    assert periodic_runs.find_runs(codes).tolist() == [[500, 280_000, 70_000], [280_500, 200_000, 1]]


def test_squared_differences_are_exact():
    draw = np.random.default_rng(4)
    blocks, windows = draw.integers(0, 2**30, (3, 8)).astype(np.uint64), draw.integers(0, 2**30, (3, 22)).astype(np.uint64)
    windows[1, 5:13] = blocks[1]
    found = periodic_runs.squared_differences(blocks, windows)
    for row in range(3):
        for place in range(15):
            exact = sum((int(a) - int(b)) ** 2 for a, b in zip(blocks[row], windows[row, place : place + 8]))
            assert found[row, place] == exact % (15 * 2**27 + 1)


def test_run_digests_of_no_and_tied_runs(spark):
    tied = " ".join(["a b"] * 15 + ["c"] + ["d e"] * 15)
    rows = {r["doc_id"]: r for r in jobs.run_digests(spark.createDataFrame([(1, None, "", 1), (2, tied, "", 1)], DOCS)).collect()}
    assert rows[1]["n_runs"] == 0 and rows[1]["start"] is None and rows[1]["exponent_milli"] is None
    assert (rows[2]["n_runs"], rows[2]["start"], rows[2]["length"], rows[2]["period"], rows[2]["exponent_milli"]) == (2, 0, 30, 2, 15000)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert periodic_runs.collapse_runs(docs).count() == 0
    assert sharding.place_documents(docs, 16).count() == 0
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_a_further_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(20_000).select(sharding.jump_shard(F.col("id"), 16).alias("old"), sharding.jump_shard(F.col("id"), 17).alias("new"))
    moved = rows.where("old <> new")
    assert {r["new"] for r in moved.select("new").distinct().collect()} == {16}
    assert abs(moved.count() - 20_000 / 17) < 150
    sizes = [r["count"] for r in rows.groupBy("old").count().collect()]
    assert len(sizes) == 16 and max(abs(n - 1250) for n in sizes) < 150


def test_places_have_no_gaps_with_repeated_and_null_rows(spark, tmp_path):
    rows = [(k, f"text é {k}", "", k) for k in range(300)] + [(7, "same", "", 1)] * 200 + [(None, None, "", 1)] * 3
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    found = sharding.place_documents(docs, 4).collect()
    for shard in range(4):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len(found) == len(rows) and len({r["shard"] for r in found if r["doc_id"] == 7}) == 1
    assert {(r["size"], r["text_crc32"]) for r in found if r["doc_id"] is None} == {(1, 0)}
    assert all(r["size"] == 1 + len(f"text é {r['doc_id']}".encode()) for r in found if r["doc_id"] not in (7, None))
    sharding.write_shards(docs, str(tmp_path / "out"), 4, shard_col="dealt")
    written = spark.read.parquet(str(tmp_path / "out"))
    assert written.count() == len(rows) and written.where(F.col("dealt") != sharding.jump_shard(F.col("doc_id"), 4)).count() == 0


def test_whitened_vectors_equal_a_dense_solution(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.standard_normal((400, 24)) * np.linspace(0.2, 3, 24)).astype(np.float32)
    rows = [(k, v.tolist(), 1.0) for k, v in enumerate(vectors)] + [(1000 + k, vectors[0].tolist(), 1.0) for k in range(150)]
    odd = [(2000, None, 1.0), (2001, [None] * 24, 1.0), (2002, [math.nan] * 24, 1.0), (2003, [math.inf] + [0.0] * 23, 1.0), (2004, [1.0], 1.0), (2005, [], 1.0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, whitened double")
    found = whitening.whiten(table, components=6).toPandas()
    x = np.floor(np.array([v for _, v, _ in rows], np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
    different = np.unique(x, axis=0)
    n, sums = len(different), different.sum(axis=0)
    centred = (n * different - sums) / n
    values, columns = np.linalg.eigh(centred.T @ centred / n)
    expected = ((n * x - sums) / n @ columns[:, ::-1][:, :6]) / np.sqrt(values[::-1][:6])
    white = found.pivot(index="vec_id", columns="component", values="whitened").loc[[k for k, _, _ in rows]].to_numpy()
    assert len(found) == 6 * len(rows) and np.abs(np.abs(white) - np.abs(expected)).max() < 1e-9
    exact = dict(zip([k for k, _, _ in rows], ((n * x - sums) ** 2).sum(axis=1).tolist()))
    assert all(int(d) == exact[k] for k, d in zip(found["vec_id"], found["deviation"])) and set(found["n"]) == {n}
    shares = found.drop_duplicates("component").sort_values("component")["explained"]
    assert np.allclose(shares, values[::-1][:6] / values.sum(), rtol=1e-12) and found["identity_error"].max() < 1e-9


def test_components_of_a_wide_matrix_with_equal_values():
    draw = np.random.default_rng(5)
    turn = np.linalg.qr(draw.standard_normal((300, 300)))[0]
    exact = np.concatenate([[9, 9, 9, 5], np.linspace(1, 0, 296)])
    matrix = (turn * exact) @ turn.T
    values, columns = whitening.widest_components(lambda c: matrix @ c, 300, 5)
    assert np.abs(values - exact[:5]).max() < 1e-12 and np.abs(matrix @ columns - columns * values).max() < 1e-12


def test_vectors_without_variance_give_no_rows(spark):
    same = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(5)], "vec_id long, embedding array<double>")
    assert whitening.whiten(same).count() == 0
    line = spark.createDataFrame([(k, [float(k), 2.0 * k]) for k in range(5)], "vec_id long, embedding array<double>")
    assert {r["component"] for r in whitening.whiten(line).collect()} == {1}


def test_long_reply_chains_read_back(spark):
    """Turns made up for the test: one chain of 1,000 and short ones beside it."""
    turns = [(1, k, "user" if k % 2 == 0 else "assistant", f"turn {k} </s>") for k in range(1000)] + [(c, k, "user", f"{c} {k}") for c in range(2, 9) for k in range(c)]
    done = chat.format_conversations(chat.thread_messages(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")))
    read = {r["tree"]: r["turns"] for r in done.select("tree", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    for conv in range(1, 9):
        assert [(t["role"], t["text"]) for t in read[conv]] == [(role, text) for c, _, role, text in turns if c == conv]
