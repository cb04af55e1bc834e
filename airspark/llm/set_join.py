"""Groups of documents whose word shingles overlap, by a size-aware set join.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Small and large sets are joined differently:

* A small set has few subsets of the size that two linked sets must share.
  These subsets are enumerated, and sets that meet in one are linked without
  further comparison.
* A large set is looked up in inverted lists, from shingle to sets. A set whose
  shingles are mostly its own can't link and drops out first; the others are
  looked up under their rarest shingles only, as many as two linked sets can't
  both miss. Members of a list are compared with one central member at first,
  and then only across what has not yet been connected, so a large group of
  similar documents costs about one comparison for each.

Enumeration ends where it would make more rows than the lists do.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airspark.llm.components import components, members, stars
from airspark.llm.storage import NO_ID, join_small, stored, with_row_keys
from airspark.llm.text_arrays import mix, shingles, slices, words

#: Shingles of least hash by which sets without enough in common with others are told, at least.
SAMPLE = 64
#: Rows that a shingle of a large set costs: one in its list, one to count by.
LIST_ROWS = 2
#: Most rounds of comparing lists with a central member before all that remains is compared in pairs.
ROUNDS = 3
#: Pairs looked through in a list at about the cost of one more round for a row of it.
PAIRS = 100


def spare(size: int, percent: int) -> int:
    """How many shingles of a set can be missing from a set that it links to."""
    return size - -(-percent * size // 100)


def small_size(percent: int) -> int:
    """The first size whose subsets would make more rows than its inverted lists."""
    size = 1
    while sum(comb(size, k) for k in range(spare(size, percent) + 1)) <= max(LIST_ROWS * size, 1):
        size += 1
    return size


def least_shared(percent: int) -> float:
    """The share of a set's sample that a linked set has, but for odds below 1e-12."""
    miss, odds = 1 - percent / 100, 0.0
    for missing in range(SAMPLE, 0, -1):
        odds += comb(SAMPLE, missing) * miss ** missing * (1 - miss) ** (SAMPLE - missing)
        if odds > 1e-12:
            return 1 - missing / SAMPLE
    return 1.0


def _sets(size: int, percent: int | None):
    """(id, text_key, text) rows to ``id, text_key, node, n, shingles``: a hash that names the set, its size, and
    the set itself or, with ``percent``, those of its shingles that have the least hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(2)):
                values, rows = shingles(*words(data, offsets), size)
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values))))
                count = np.diff(rows)
                node = mix(sums[rows[1:]] - sums[rows[:-1]] + count.astype(np.uint64))
                if percent is not None:
                    most = np.maximum(SAMPLE, count - -(-percent * count // 100) + 1)
                    keep = np.arange(len(values)) - np.repeat(rows[:-1], count) < np.repeat(most, count)
                    values, rows = values[keep], np.concatenate(([0], np.cumsum(np.minimum(count, most))))
                yield pa.RecordBatch.from_arrays(
                    [*batch.select([0, 1]).slice(first, len(count)).columns, pa.array(node.view(np.int64)), pa.array(count),
                     pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), pa.array(values.view(np.int64)))],
                    ["id", "text_key", "node", "n", "shingles"])

    return run


def _linked(common: Column, n: Column, m: Column, percent: int) -> Column:
    return 100 * common >= percent * (n + m - common)


def _subsets(percent: int):
    """Small sets to a row for each subset that a linked set may share: ``subset, common, node, n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for node, n, values in zip(*(c.to_pylist() for c in batch.columns)):
                codes = mix(np.array(values, np.int64).view(np.uint64))
                total = codes.sum(dtype=np.uint64)
                for gone in range(spare(n, percent) + 1):
                    away = codes[np.array(list(combinations(range(n), gone)), np.int64)].sum(1, dtype=np.uint64) \
                        if gone else np.zeros(1, np.uint64)
                    keys = mix(total - away + np.uint64(n - gone)).view(np.int64)
                    out.append((keys, np.full(len(keys), n - gone), np.full(len(keys), node), np.full(len(keys), n)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)],
                                                 ["subset", "common", "node", "n"])

    return run


def _small_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links between small sets. In a subset's group every set that links to any links to the smallest."""
    rows = stored(sets.select("node", "n", "shingles").mapInArrow(
        _subsets(percent), "subset long, common long, node long, n long"), "subsets")
    center = (rows.groupBy("subset", "common").agg(F.min(F.struct("n", "node")).alias("center"), F.count("*").alias("sets"))
              .where("sets > 1").drop("sets"))
    return (rows.join(center, ["subset", "common"])
            .where((F.col("node") != F.col("center.node"))
                   & _linked(F.col("common"), F.col("n"), F.col("center.n"), percent))
            .select(F.col("node").alias("a"), F.col("center.node").alias("b")))


def _shared(rows: DataFrame) -> DataFrame:
    """``node, shingle`` rows whose shingle is in more than one set, with ``sets``, their number."""
    return rows.join(rows.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1"), "shingle")


def _candidates(sets: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Large sets that may link: ``node, n, shared`` (shingles that other such sets have) and ``rarest`` of them."""
    sample = sets.select("node", F.explode("shingles").alias("shingle"))
    # All that a set shares is counted only if the largest set it can link to is in the sample as a whole.
    enough = F.when(100 * F.col("n") < percent * (SAMPLE + 1), 100 * F.col("found") >= percent * F.col("n")).otherwise(
        F.col("found") >= least_shared(percent) * F.size("shingles"))
    left = stored(_shared(sample).groupBy("node").agg(F.count("*").alias("found")).join(sets, "node")
                  .where(enough).select("node", "id"), "similar-sets")
    whole = (join_small(documents, left.select("id").distinct(), ["id"], "inner").select("id", "text_key", "text")
             .mapInArrow(_sets(size, None), "id long, text_key long, node long, n long, shingles array<long>")
             .join(left.select("node"), "node", "left_semi").dropDuplicates(["node"]))
    whole = stored(whole.select("node", "n", "shingles"), "whole-sets")
    shared = (_shared(whole.select("node", "n", F.explode("shingles").alias("shingle"))).groupBy("node", "n")
              .agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("shared")))
    # In the order from rare to common a set's own shingles come first, and need no list.
    spare_ = F.col("n") - F.ceil(F.col("n") * percent / F.lit(100)).cast("long")
    listed = F.greatest(spare_ + 1 - (F.col("n") - F.size("shared")), F.lit(0)).cast("int")
    return stored(shared.where(100 * F.size("shared") >= percent * F.col("n")).select(
        "node", "n", F.col("shared.shingle").alias("shared"),
        F.slice(F.col("shared.shingle"), F.lit(1), listed).alias("rarest")), "candidates")


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the ``a, b`` pairs that link, by their whole sets."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("shared").alias(f"set_{name}"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(_linked(common, F.col("n_a"), F.col("n_b"), percent)).select("a", "b"))


def _large_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect whatever large sets are connected."""
    lists = stored(sets.select("node", "n", F.size("shared").alias("k"), F.explode("rarest").alias("shingle")), "lists")
    links, own, size = None, F.col("node"), lists.count()
    possible = lambda k, m, n, o: _linked(F.least(k, m), n, o, percent)
    for _ in range(ROUNDS):
        # The set with the fewest shingles of its own is the likeliest to link to the others.
        center = lists.groupBy("shingle").agg(F.min(F.struct(F.col("n") - F.col("k"), "node", "n", "k")).alias("c"),
                                              F.count("*").alias("sets")).where("sets > 1").drop("sets")
        around = lists.join(center, "shingle")
        pairs = (around.where((own != F.col("c.node")) & possible(F.col("k"), F.col("c.k"), F.col("n"), F.col("c.n")))
                 .select(own.alias("a"), F.col("c.node").alias("b")).distinct())
        found = stored(_compare(pairs, sets, percent), "links")
        # Stars connect what the links so far do, and leave the next round less to do.
        links = stars(found if links is None else links.union(found))
        # The center is done with. A list goes on while it holds sets that are not connected.
        joined = around.where(own != F.col("c.node")).select(*lists.columns).join(members(links), "node", "left")
        joined = stored(joined.withColumn("component", F.coalesce("component", "node")), "lists-left")
        going = (joined.groupBy("shingle", "component").agg(F.count("*").alias("part")).groupBy("shingle")
                 .agg(F.max_by("component", "part").alias("main"), F.max("part").alias("part"), F.sum("part").alias("sets"))
                 .where("part < sets").drop("part"))
        left = stored(joined.join(going, "shingle"), "lists")
        # Only sets outside a list's main component have yet to meet the others there.
        remaining = left.where("component <> main").agg(F.sum("sets")).first()[0]
        if remaining is None:
            return links
        if remaining <= PAIRS * size:
            break
        lists = left.select("node", "n", "k", "shingle")
    # Two sets may share many lists; they meet in the first of those only.
    left = stored(left.join(sets.select("node", "rarest"), "node"), "lists-last")
    # What comes before that list's shingle in either set can't be common to them.
    left = left.withColumn("k", F.col("k") - F.array_position("rarest", F.col("shingle")) + 1)
    other = left.select("shingle", *(F.col(c).alias(f"{c}_b") for c in ("node", "n", "k", "component", "rarest")))
    pairs = (left.where("component <> main").join(other, "shingle").where(
        ((F.col("component_b") == F.col("main")) | (F.col("node") < F.col("node_b"))) & (F.col("component") != F.col("component_b"))
        & possible(F.col("k"), F.col("k_b"), F.col("n"), F.col("n_b"))
        & (F.get(F.array_intersect("rarest", "rarest_b"), F.lit(0)) == F.col("shingle")))
        .select(own.alias("a"), F.col("node_b").alias("b")))
    return links.union(stored(_compare(pairs, sets, percent), "last-links"))


def _grouped(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``id, text_key, n, component, first`` for (id, text_key, text) rows; the component is null without shingles."""
    every = stored(texts.mapInArrow(
        _sets(size, percent), "id long, text_key long, node long, n long, shingles array<long>"), "sets")
    sets = stored(every.where("n > 0").groupBy("node").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("shingles").alias("shingles")), "distinct-sets")
    edge = small_size(percent)
    large = sets.where(F.col("n") >= -(-percent * edge // 100))
    links = _small_links(sets.where(F.col("n") < edge), percent).union(
        _large_links(_candidates(large, texts, size, percent), percent))
    member = components(links).join(sets.select("node", "id"), "node")
    names = member.groupBy("component").agg(F.min("id").alias("first"))
    named = stored(member.join(names, "component").select("node", "component", "first"), "components")
    all_sets = sets.select("node", "id").join(named, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), F.coalesce("first", "id").alias("first"))
    return every.where("n > 0").join(all_sets, "node").select("id", "text_key", "n", "component", "first").union(
        every.where("n = 0").select("id", "text_key", "n", F.lit(None), "id"))


def similar_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Words are runs of anything but ASCII white space, A-Z as a-z; a set holds a
    text's distinct ``size``-word shingles, or the whole text as one if it has
    fewer words. Documents link when ``100 * intersection >= percent * union``.
    ``component_id`` is the smallest id that links lead to, the document's own
    included. Null and empty texts have no shingles and no links. Rows with a
    null id link like others; their component is null if it has no id at all.
    Shingles and sets are compared by 64-bit hashes.
    """
    found = _grouped(with_row_keys(documents).select(
        F.col("__id_key").alias("id"), F.col("__text_key").alias("text_key"), "text"), size, percent)
    known = lambda c: F.when(F.col(c) != NO_ID, F.col(c))
    return found.select(known("id").alias("doc_id"), F.col("n").alias("n_shingles"), known("first").alias("component_id"))


def keep_one_of_each(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one of each group of similar ones: that of the smallest id.

    Documents without words belong to no group and stay. Of rows that repeat
    both id and text one stays. Columns are unchanged.
    """
    keyed, keys = with_row_keys(documents), ["__id_key", "__text_key"]
    found = stored(_grouped(keyed.select(F.col("__id_key").alias("id"), F.col("__text_key").alias("text_key"), "text"),
                            size, percent).select("id", "text_key", "component"), "groups")
    place = F.struct("id", "text_key")
    first = found.where("component is not null").groupBy("component").agg(F.min(place).alias("kept"))
    named = lambda df: df.select(F.col("id").alias(keys[0]), F.col("text_key").alias(keys[1])).distinct()
    others = stored(named(found.join(first, "component").where(place != F.col("kept"))), "similar-others")
    repeated = stored(named(found.groupBy("id", "text_key").count().where("count > 1")), "repeated-rows")
    kept = join_small(keyed, others, keys, "left_anti")
    once = join_small(kept, repeated, keys, "left_semi").dropDuplicates(keys)
    return join_small(kept, repeated, keys, "left_anti").union(once).drop(*keys)
