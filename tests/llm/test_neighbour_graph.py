import numpy as np

from lapforge.llm.neighbour_graph import build_graph, search_graph

SCHEMA = "vec_id bigint, embedding array<float>, score string"


def nearest(x, ids, q, k):
    scores = x.astype(float) @ x[q].astype(float)
    return [ids[i] for i in np.lexsort((ids, -scores)) if i != q][:k]


def test_search_finds_most_neighbours(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1500, 16)).astype(np.float32)
    x[700:1000] = x[0]  # a vector with very many copies
    rows = [(i * 2, v.tolist(), "clash") for i, v in enumerate(x)]
    odd = [(9000, None, ""), (9020, [1.0, None], ""), (9040, [float("nan")] * 16, ""), (9060, [0.0] * 16, ""), (9080, [], ""), (None, [1.0] * 16, "")]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    found = {}
    for r in search_graph(build_graph(table, near=20), table.where("vec_id % 20 = 0"), k=10, beam=40).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    ids, right = np.arange(1500) * 2, 0
    assert set(found) == set(range(0, 3000, 20))
    for query, hits in found.items():
        expected = nearest(x, ids, query // 2, 10)
        right += len({v for _, v, _ in hits} & set(expected))
        assert [r for r, _, _ in hits] == list(range(1, 11)) and hits == sorted(hits, key=lambda h: (-h[2], h[1]))
        assert all(abs(score - float(x[v // 2].astype(float) @ x[query // 2].astype(float))) < 1e-9 for _, v, score in hits)
    assert right / 10 / len(found) > 0.95
    assert [v for _, v, _ in found[0]] == nearest(x, ids, 0, 10)  # copies come in order of their ids


def test_tiny_tables_are_searched_whole(spark):
    rows = [(0, [1.0, 0.0], ""), (1, [0.5, 0.5], ""), (2, [0.5, 0.5], ""), (3, [-1.0, 0.0], "")]
    for size, expected in ((4, [1, 2, 3]), (2, [1]), (1, []), (0, [])):
        table = spark.createDataFrame(rows[:size], SCHEMA)
        hits = search_graph(build_graph(table), table.where("vec_id = 0")).orderBy("rank").collect()
        assert [r["vec_id"] for r in hits] == expected
