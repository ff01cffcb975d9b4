"""Near copies among vectors and preference records, on small made-up rows."""

from __future__ import annotations

import numpy as np

from cellhour.llm import neighbor_graph
from cellhour.llm.preferences import preference_records


def test_links_match_a_comparison_of_all_pairs(spark):
    random = np.random.default_rng(5)
    x = random.normal(size=(300, 16))
    x[100:140] = x[7] + 0.1 * random.normal(size=(40, 16))
    x[200:220] = 3 * x[8]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(300, None), (301, []), (302, [0.0] * 16), (303, [float("nan")] * 16), (304, [None] * 16), (None, x[7].tolist())]
    found = {r["vec_id"]: r for r in neighbor_graph.near_copies(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), tile_rows=64).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = np.array([found[i]["n_links"] for i in range(300)])
    assert (got <= true).all() and got.sum() >= 0.9 * true.sum()
    assert {found[i]["component_id"] for i in range(200, 220)} == {8}
    assert all((found[i]["n_links"], found[i]["component_id"]) == (0, i) for i in range(300, 305))


def test_links_across_cells_are_found(spark):
    # Pairs without clusters, which cells often part, beside one large group.
    random = np.random.default_rng(3)
    x = random.normal(size=(1_200, 32))
    x[600:] = x[:600] + 0.85 * random.normal(size=(600, 32))
    x = np.concatenate([x, random.normal(size=32) + 0.1 * random.normal(size=(150, 32))])
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in neighbor_graph.near_copies(vectors, min_cosine=0.7, tile_rows=64).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.7).sum(axis=1) - 1
    got = np.array([found[i] for i in range(len(x))])
    paired = np.flatnonzero(true[:1_200])
    assert (got <= true).all() and (got[paired] / true[paired]).mean() >= 0.95


def test_preference_records(spark):
    # Invented chat turns.
    hello, good, bad = ("user", "hello <|end|>"), ("assistant", "good"), ("assistant", "bad")
    pairs = [(1, [hello, good], [hello, bad]), (2, [hello], [hello]), (3, None, [bad]), (4, [hello, good, hello], [hello, good])]
    turns = "array<struct<role:string,text:string>>"
    rows = {r["pair_id"]: r for r in preference_records(spark.createDataFrame(pairs, f"pair_id int, chosen {turns}, rejected {turns}")).collect()}
    first = rows[1]
    assert first["prompt"] == "<|user|>\nhello < |end|><|end|>\n" and first["shared_turns"] == 1
    assert [tuple(p) for p in first["chosen"]] == [("<|assistant|>\n", False), ("good<|end|>\n", True)]
    assert [tuple(p) for p in first["rejected"]] == [("<|assistant|>\n", False), ("bad<|end|>\n", True)]
    assert (rows[2]["chosen"], rows[2]["rejected"]) == ([], [])
    assert (rows[3]["prompt"], rows[3]["chosen"], len(rows[3]["rejected"])) == ("", [], 2)
    assert (rows[4]["shared_turns"], len(rows[4]["chosen"]), rows[4]["rejected"]) == (2, 2, [])
