import math

from pyspark.sql import functions as F

from airspark.llm.mixing import mix_sources, poisson_cdf


def test_poisson_distribution(spark):
    for mean in (0.0, 0.3, 4.0, 900.0):
        cdf = spark.range(1).select(poisson_cdf(F.lit(mean))).first()[0]
        total = 0.0
        for k in range(0, len(cdf), max(1, len(cdf) // 7)):
            total = sum(math.exp(-mean + (i * math.log(mean) if mean else (0 if i == 0 else -math.inf)) - math.lgamma(i + 1))
                        for i in range(k + 1))
            assert abs(cdf[k] - total) < 1e-9
        assert abs(cdf[-1] - 1) < 1e-9


def test_sources_meet_their_weights(docs):
    rows = [(i, "x" * 50, "large" if i % 10 else "small") for i in range(20000)]
    mixed = mix_sources(docs(rows), {"large": 0.5, "small": 0.5})
    size = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(size["large"] - 10000) < 500 and abs(size["small"] - 10000) < 500
    assert sorted(mixed.collect()) == sorted(mix_sources(docs(rows).repartition(7), {"large": 0.5, "small": 0.5}).collect())
    copies = [r["copy"] for r in mixed.where("doc_id = 10").collect()]
    assert sorted(copies) == list(range(1, len(copies) + 1))


def test_odd_rows(docs):
    rows = [(1, None, None), (2, "", "empty"), (None, "text", None), (None, "text", None), (3, "more", "")]
    df = docs(rows).withColumn("copy", F.lit("replaced"))
    assert {r["source"] for r in mix_sources(df).collect()} <= {None, ""}
    assert mix_sources(docs([])).collect() == []
