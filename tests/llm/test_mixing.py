from math import exp

from pyspark.sql import functions as F

from parley.llm import mixing
from tests.llm.rows import documents


def quantile(rate, chance):
    k, term = 0, exp(-rate)
    below = term
    while chance >= below and k < 10_000:
        k += 1
        term *= rate / k
        below += term
    return k


def test_poisson_quantiles(spark):
    cases = [(r, c / 97) for r in (0.0, 0.01, 0.7, 1.0, 3.3, 40.0) for c in range(97)]
    frame = spark.createDataFrame(cases, "rate double, chance double")
    rows = frame.select("rate", "chance", mixing.poisson_quantile(mixing.cumulative_poisson(F.col("rate")), F.col("chance")).alias("k")).collect()
    assert [r.k for r in rows] == [quantile(r.rate, r.chance) for r in rows]


def test_mix_meets_the_targets(spark):
    frame = documents(spark, ["x" * 50] * 12_000, sources=("a", "a", "a", "b", None))
    targets = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("gone", 9.0)], "source string, weight double")
    rates = mixing.repetition_rates(mixing.source_amounts(frame), targets)
    mix = mixing.mixed(frame.withColumn("copy", F.lit("clash")), rates)
    count = {r["source"]: r["count"] for r in mix.groupBy("source").count().collect()}
    assert abs(count["b"] / (count["a"] + count["b"]) - 0.75) < 0.02
    assert abs(sum(count.values()) - 12_000) < 400 and count[None] == 2400
    assert mix.select("doc_id", "copy").distinct().count() == mix.count()
    assert sorted(map(tuple, mix.collect()), key=repr) == sorted(map(tuple, mixing.mixed(frame.repartition(7), rates).select(mix.columns).collect()), key=repr)


def test_high_rates_and_odd_rows(spark):
    frame = documents(spark, [None, "", "text", "text"], sources=("a",))
    rates = spark.createDataFrame([("a", 1500.0)], "source string, rate double")
    counts = [r["count"] for r in mixing.mixed(frame, rates).groupBy("doc_id").count().collect()]
    assert len(counts) == 4 and all(1300 < n < 1700 for n in counts)
    assert mixing.to_flattened_sources(frame.limit(0)).count() == 0
    assert mixing.to_flattened_sources(documents(spark, [None, ""])).count() <= 10
