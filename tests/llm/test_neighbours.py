import numpy as np
from pyspark.sql import functions as F

from hearth.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, shard string, vector int"


def table(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    return spark.createDataFrame([(i, v if v is None else [None if x is None else float(x) for x in v], "a", 1) for i, v in zip(ids, vectors)], SCHEMA)


def brute_force(vectors, query, count):
    v = np.array(vectors, np.float32).astype(float)
    cosines = (v * v[query]).sum(1) / (np.sqrt((v * v).sum(1)) * np.sqrt((v[query] ** 2).sum()))
    others = [i for i in np.lexsort((np.arange(len(v)), -cosines)) if i != query]
    return [(i, cosines[i]) for i in others[:count]]


def test_recall_and_scores_against_brute_force(spark):
    chance = np.random.default_rng(1)
    vectors = chance.normal(size=(3000, 24))
    vectors[1000:1600] = vectors[1000]
    rows = neighbours.nearest(table(spark, vectors.tolist()), F.col("vec_id") % 50 == 0, shard_rows=1100).collect()
    found: dict = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 3000, 50)) and {len(f) for f in found.values()} == {5}
    hits = 0
    for query, own in found.items():
        true = dict(brute_force(vectors, query, 5))
        hits += len(true.keys() & {i for i, _ in own})
        assert all(abs(true[i] - score) < 1e-12 for i, score in own if i in true)
        assert own == sorted(own, key=lambda x: (-x[1], x[0]))
    assert hits >= 0.95 * 5 * len(found)
    assert [i for i, _ in found[1000]] == [1001, 1002, 1003, 1004, 1005]


def test_unusable_vectors_and_few_candidates(spark):
    odd = [[1, 0], None, [0, 0], [None, 1], [float("nan"), 1], [float("inf"), 1], [1, 1], [0, -1], [1, 2, 3], [1, 0]]
    rows = neighbours.nearest(table(spark, odd, [*range(9), 0]), F.lit(True)).collect()
    assert {(r.query_id, r.rank, r.vec_id) for r in rows} == {(0, 1, 6), (0, 2, 7), (6, 1, 0), (6, 2, 7), (7, 1, 0), (7, 2, 6)}


def test_empty_table(spark):
    assert neighbours.nearest(table(spark, [[1.0]]).limit(0), F.lit(True)).count() == 0
