import numpy as np

from quotelake.llm import vectors


def test_links_equal_all_pairs(spark):
    """Made-up vectors around a few centres, with unusable ones among them."""
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    v = np.repeat(base, 6, 0) + rng.normal(size=(240, 16)) * 0.12
    rows = [(i, x.tolist(), int(i % 2)) for i, x in enumerate(v)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] + [1.0] * 15, 1), (903, v[0].tolist(), None), (904, [None] * 16, 0), (905, [], 0), (906, [1.0], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = vectors.near_duplicate_vectors(df)
    got = {r["vec_id"]: r["n_links"] for r in found.collect()}
    unit = v / np.linalg.norm(v, axis=1)[:, None]
    same = (np.arange(240)[:, None] - np.arange(240)) % 2 == 0
    true = ((unit @ unit.T >= 0.93) & same).sum(1) - 1
    assert len(got) == 247 and all(got[i] == 0 for i in range(900, 907))
    assert all(got[i] <= n for i, n in enumerate(true)) and sum(got.values()) >= 0.9 * true.sum()
    assert vectors.recall(df, found) >= 0.9
    assert vectors.near_duplicate_vectors(df.limit(0)).count() == 0


def test_copies_and_tight_groups(spark):
    """Made-up vectors: 300 equal ones, 700 almost equal ones, and some far from all others."""
    rng = np.random.default_rng(3)
    centre = rng.normal(size=16)
    v = np.concatenate([np.tile(centre, (300, 1)), centre + rng.normal(size=(700, 16)) * 0.01, np.eye(16) * 3])
    df = spark.createDataFrame([(i, x.tolist(), 1) for i, x in enumerate(v.astype("f4"))], "vec_id long, embedding array<float>, label int")
    got = vectors.near_duplicate_vectors(df).collect()
    assert len(got) == 1016
    assert {(r["n_links"], r["component_id"]) for r in got if r["vec_id"] < 1000} == {(999, 0)}
    assert all(r["n_links"] == 0 and r["kept"] for r in got if r["vec_id"] >= 1000)
