"""Reproducible imputation: assign products, customers and quantities to incomplete lines.

Every draw is keyed by the line's ids (see :mod:`roastery.functions.draws`), so the
result does not depend on partitioning, task retries or the order of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastery.functions.draws import keyed_uniform
from roastery.operators.joins import join_dimension

LINE_IDS = ("store_key", "date_key", "txn_seq")


def _mix_array(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group of ``keys``: products ordered by key with their running weight share."""
    w = Window.partitionBy(*keys).orderBy("product_key").rowsBetween(Window.unboundedPreceding, 0)
    tot = Window.partitionBy(*keys)
    shares = counts.withColumn("cum_share", F.sum("weight").over(w) / F.sum("weight").over(tot))
    return shares.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("product_key", "cum_share"))).alias("mix")
    )


def _pick(mix: Column, u: Column) -> Column:
    """First product whose running share is >= u; the last one catches rounding."""
    hit = F.filter(mix, lambda m: m["cum_share"] >= u)
    return F.coalesce(F.element_at(hit, 1)["product_key"], F.element_at(mix, -1)["product_key"])


def weighted_product_assign(
    lines: DataFrame,
    product: DataFrame,
    seed: int = 1234,
    ids: Sequence[str] = LINE_IDS,
) -> DataFrame:
    """Assign a product to lines whose product_key is not in ``product``.

    Each store's mix is the known products sold in its lines, weighted by line counts;
    stores without such lines (and a null store) use the chain-wide mix. Mixes are one
    row per store (an array of at most the product count), joined to the lines, so the
    hot store costs no more than any other and no line is multiplied.
    """
    known = product.select("product_key").distinct()
    sold = lines.join(known, "product_key", "left_semi")
    per_store = sold.groupBy("store_key", "product_key").agg(F.count(F.lit(1)).alias("weight"))
    store_mix = _mix_array(per_store, ["store_key"]).withColumnRenamed("mix", "_store_mix")
    chain_counts = per_store.groupBy("product_key").agg(F.sum("weight").alias("weight"))
    chain_mix = _mix_array(chain_counts.withColumn("_chain", F.lit(0)), ["_chain"]).withColumnRenamed("mix", "_chain_mix")

    todo = lines.join(known, "product_key", "left_anti").withColumn("_chain", F.lit(0))
    todo = join_dimension(todo, store_mix, "store_key", "left")
    todo = todo.join(F.broadcast(chain_mix), "_chain", "left")
    mix = F.coalesce(F.col("_store_mix"), F.col("_chain_mix"))
    u = keyed_uniform(seed, *ids)
    return todo.withColumn("assigned_product_key", _pick(mix, u)).drop("_chain", "_store_mix", "_chain_mix")


def tiered_customer_assign(
    lines: DataFrame,
    loyal_ids: int = 80,
    max_ids: int = 2000,
    loyal_share: float = 0.65,
    loyal_seed: int = 4321,
    index_seed: int = 9876,
    ids: Sequence[str] = LINE_IDS,
) -> DataFrame:
    """Assign a customer to lines without one: a loyal id (1..loyal_ids) with probability
    ``loyal_share``, else an occasional id (loyal_ids+1..max_ids); key = store x 100000 + id."""
    u1 = keyed_uniform(loyal_seed, *ids)
    u2 = keyed_uniform(index_seed, *ids)
    tail = max_ids - loyal_ids
    local = F.when(u1 < loyal_share, F.floor(u2 * loyal_ids) + 1).otherwise(
        F.floor(u2 * tail) + loyal_ids + 1 if tail > 0 else F.lit(loyal_ids)
    )
    store = F.coalesce(F.col("store_key"), F.lit(0)).cast("bigint")
    return lines.where(F.col("customer_key").isNull()).withColumn(
        "assigned_customer_key", (store * 100000 + local).cast("bigint")
    )


def quantity_draw(
    lines: DataFrame,
    p1: float = 0.80,
    p2: float = 0.15,
    p3: float = 0.04,
    seed: int = 42,
    ids: Sequence[str] = LINE_IDS,
) -> DataFrame:
    """Draw a plausible quantity for lines whose quantity is null or not positive:
    1, 2, 3 with probabilities p1, p2, p3 (strict comparisons), else 4 or 5 from a second
    draw at ``seed + 31``."""
    u = keyed_uniform(seed, *ids)
    v = keyed_uniform(seed + 31, *ids)
    c1, c2, c3 = p1, round(p1 + p2, 12), round(p1 + p2 + p3, 12)
    q = (
        F.when(u < c1, 1)
        .when(u < c2, 2)
        .when(u < c3, 3)
        .otherwise(F.floor(v * 2 + 4))
    )
    bad = F.col("quantity_sold").isNull() | (F.col("quantity_sold") <= 0)
    return lines.where(bad).withColumn("drawn_quantity", q.cast("int"))
