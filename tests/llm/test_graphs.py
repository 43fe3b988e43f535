import random

from quotelake.llm import graphs


def test_components_of_long_paths_stars_and_rings(spark):
    """The edges lie in seven partitions, so no task sees a whole component."""
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(480, 520)]
    ring = [(i, 700 + (i - 699) % 9) for i in range(700, 709)]
    edges = path + star + ring + ring[:3] + [(900, 900)]
    random.Random(1).shuffle(edges)
    got = dict(graphs.components(spark.createDataFrame(edges, "a long, b long").repartition(7)).collect())
    want = {i: 100 for i in range(100, 161)} | {i: 480 for i in range(480, 520)} | {i: 700 for i in range(700, 709)}
    assert got == want


def test_no_edges(spark):
    assert graphs.components(spark.createDataFrame([], "a long, b long")).count() == 0
