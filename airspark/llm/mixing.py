"""Mixing sources to target weights by repeating or leaving out documents.

A source whose target share of the corpus is r times its present share should
appear r times on average. Each document draws its number of copies from a
Poisson distribution with that mean, by inverting the distribution at a number
hashed from its id and the seed. The draw needs no coordination: it is the same
in every run and on every executor, and a source of any size meets its target
closely. A hash of each copy then deals all copies out in random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airspark.llm.storage import join_small, stored

#: Without target weights a source of n bytes weighs n to this power, which lifts small sources.
TEMPERATURE = 0.7


def _uniform(*columns: Column) -> Column:
    """A number in [0, 1) hashed from the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def poisson_cdf(mean: Column) -> Column:
    """Array of P(X <= 0), P(X <= 1), ... up to where nothing is left in double precision.

    Terms are summed by their logarithms, so that large means don't underflow.
    """
    last = F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int")
    terms = F.transform(F.sequence(F.lit(0), last), lambda k: F.struct(
        k.alias("k"), F.when(mean > 0, F.log(mean)).otherwise(F.lit(float("-inf"))).alias("log")))
    start = F.struct((-mean).alias("log"), F.lit(0.0).alias("sum"), F.array().cast("array<double>").alias("cdf"))

    def add(so_far, term):
        log = F.when(term["k"] == 0, so_far["log"]).otherwise(so_far["log"] + term["log"] - F.log(term["k"].cast("double")))
        total = so_far["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(so_far["cdf"], F.array(total)).alias("cdf"))

    return F.aggregate(terms, start, add, lambda x: x["cdf"])


def repetition_rates(documents: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``source, size, rate``: each source's bytes and how often its documents should appear.

    The corpus keeps its size in bytes. Sources that ``weights`` leaves out, and
    those without text, are not repeated nor kept (rate 0).
    """
    sizes = documents.groupBy("source").agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("size"))
    if weights is None:
        wanted = F.pow(F.col("size").cast("double"), F.lit(TEMPERATURE))
    else:
        wanted = F.lit(0.0)
        for source, weight in weights.items():
            wanted = F.when(F.col("source").eqNullSafe(F.lit(source)), float(weight)).otherwise(wanted)
    sizes = stored(sizes.withColumn("wanted", F.when(F.col("size") > 0, wanted).otherwise(0.0)), "source-sizes")
    total = sizes.agg(F.sum("size").alias("size"), F.sum("wanted").alias("wanted")).first()
    scale = (total["size"] or 0) / total["wanted"] if total["wanted"] else 0.0
    return sizes.select("source", "size", F.when(F.col("size") > 0, F.col("wanted") * scale / F.col("size"))
                        .otherwise(0.0).alias("rate"))


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None, seed: int = 1) -> DataFrame:
    """The documents, each as often as its draw says, in random order, with ``copy`` (from 1).

    All columns pass through. A null source is a source of its own. Repeated
    rows draw alike; rows with a null id draw by their text.
    """
    rates = repetition_rates(documents, weights)
    limits = stored(rates.select(
        F.col("source").isNull().alias("__none"), F.coalesce("source", F.lit("")).alias("__source"),
        poisson_cdf(F.col("rate")).alias("__cdf")), "repetition-limits")
    own = F.coalesce(F.col("doc_id").cast("string"), F.col("text"), F.lit(""))
    drawn = join_small(documents.withColumns({
        "__none": F.col("source").isNull(), "__source": F.coalesce("source", F.lit(""))}), limits, ["__none", "__source"])
    value = _uniform(F.lit(seed), own)
    copies = F.size(F.filter("__cdf", lambda limit: limit <= value))
    order = F.xxhash64(F.lit(seed), own, F.col("copy"))
    columns = [F.col(f"`{c}`") for c in documents.columns if c != "copy"]
    return (drawn.drop("copy").withColumn("__copies", copies).where("__copies > 0")
            .select(*columns, F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("copy"))
            .withColumn("__order", order).repartition("__order").sortWithinPartitions("__order").drop("__order"))
