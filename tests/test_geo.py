"""Distances on the globe against known ones."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators.geo import distance_km, fix


@pytest.mark.parametrize("a,b,km", [
    (("1", "1"), ("1", "1"), 0.0),
    (("10", "0.000001"), ("11", "0.000001"), 111.19),          # one degree of the equator
    (("2.3522", "48.8566"), ("-0.1276", "51.5072"), 343.5),    # Paris to London
    (("90", "0.1"), ("-90", "-0.1"), 20015.09),                # half way round
])
def test_known_distances(spark, a, b, km):
    row = spark.range(1).select(distance_km(*[fix(F.lit(lng), F.lit(lat)) for lng, lat in (a, b)]).alias("km")).first()
    assert row.km == pytest.approx(km, rel=1e-3, abs=1e-9)


def test_unusable_fixes(spark):
    for lng, lat in (("0.00000", "1"), ("1", ""), ("1", None), ("1e1", "1"), (" 1", "1"), ("1.", "1"), ("+1", "1")):
        assert spark.range(1).select(fix(F.lit(lng), F.lit(lat)).alias("f")).first().f is None
