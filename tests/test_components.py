"""Connected components of long chains, stars and edges that say nothing."""

from castlake.operators.components import components


def test_components_of_long_chains(spark, scratch):
    edges = [(i, i + 1) for i in range(60)] + [(100, 90), (95, 100), (7, 7), (None, 3)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(61)}, 90: 90, 95: 90, 100: 90}
