"""Results do not depend on partitioning or row order; tiers follow the index."""

from pyspark.sql import functions as F

from hearth.plans.build import Build, Inputs


def _metrics(spark, data_dir, partitions, shuffle):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(shuffle))
    try:
        i = Inputs.from_dir(spark, data_dir)
        mixed = Inputs(
            i.home_values.repartition(partitions).orderBy(F.rand(3)),
            i.fair_market_rents.repartition(partitions).orderBy(F.rand(5)),
            i.income_responses.repartition(partitions),
        )
        return sorted(map(tuple, Build(mixed).metrics.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_partitioning_and_order_do_not_change_scores(spark, sf01):
    a = _metrics(spark, sf01, 1, 3)
    b = _metrics(spark, sf01, 7, 11)
    assert a == b


def test_tiers_never_fall_as_the_index_rises(spark, sf01):
    rows = sorted(
        (r["affordability_index"], r["affordability_tier"]) for r in Build(Inputs.from_dir(spark, sf01)).metrics.collect()
    )
    tiers = [t for _, t in rows]
    assert tiers == sorted(tiers)
    assert set(tiers) == {1, 2, 3, 4, 5}
