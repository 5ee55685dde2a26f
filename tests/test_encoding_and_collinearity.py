"""One-hot columns and dropped collinear features, on cases worked out by hand."""

from basketlens.operators.correlation import drop_collinear
from basketlens.operators.encoding import fit_levels, one_hot


def test_levels_seen_in_fitting_get_a_column_each(spark):
    seen = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "b")], "id int, kind string")
    levels = fit_levels(seen, ["kind"])
    assert levels == {"kind": ["a", "b"]}
    later = spark.createDataFrame([(1, "a"), (2, "new"), (3, None), (4, "b")], "id int, kind string")
    got = one_hot(later, levels)
    assert got.columns == ["id", "kind_a", "kind_b"]
    assert sorted(map(tuple, got.collect())) == [(1, 1, 0), (2, 0, 0), (3, 0, 0), (4, 0, 1)]


def test_one_of_two_collinear_features_goes(spark):
    # b is twice a; c is uncorrelated with both.
    rows = spark.createDataFrame([(1.0, 2.0, 1.0, 1), (2.0, 4.0, -1.0, 0), (3.0, 6.0, -1.0, 1), (4.0, 8.0, 1.0, 1)],
                                 "a double, b double, c double, label int")
    left = drop_collinear(rows, ["a", "b", "c"], "label").columns
    assert len({"a", "b"} & set(left)) == 1 and {"c", "label"} <= set(left)
