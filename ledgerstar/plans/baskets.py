"""Product pairs bought together in the same order (market-basket analysis).

Exact and bounded:

1. Baskets are the distinct (order, product) pairs of shipped lines.
2. A pair can reach the support threshold only if both of its products
   do, so products below the threshold are pruned first (the Apriori
   property).  That prune is exact, and it bounds the number of
   remaining products by (average basket size) / threshold, whatever the
   data size; this small product list is broadcast.
3. Baskets are hash-partitioned by order and sorted within partitions.
   Each task counts the co-occurrences of its orders with numpy, offset
   by offset over the sorted rows, and emits one (pair, count) row per
   distinct pair it saw.  No pair rows are produced per order, so a
   huge order costs memory bounded by the pruned product count.
4. A grouped sum adds the per-task counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.session import checkpoint_dir

MIN_SUPPORT = 0.001
_FLUSH_PAIRS = 2_000_000


def _count_pairs(n_items: int, flush_pairs: int = _FLUSH_PAIRS):
    """Per-partition co-occurrence counter over rows sorted by (order, item).

    The returned function is self-contained (it uses only numpy and
    pandas), so executors do not need this package installed.
    """

    def count(batches):
        import numpy as np
        import pandas as pd

        def merge(acc_codes, acc_counts, codes):
            if not codes:
                return acc_codes, acc_counts
            new = np.concatenate(codes)
            allc = np.concatenate([acc_codes, new])
            weights = np.concatenate([acc_counts, np.ones(len(new), dtype=np.int64)])
            uniq, inv = np.unique(allc, return_inverse=True)
            return uniq, np.bincount(inv, weights=weights).astype(np.int64)

        state = {"codes": np.empty(0, dtype=np.int64), "counts": np.empty(0, dtype=np.int64),
                 "pending": [], "n": 0}

        def process(orders, items):
            d = 1
            while d < len(orders):
                same = orders[:-d] == orders[d:]
                if not same.any():
                    break
                a, b = items[:-d][same], items[d:][same]
                state["pending"].append(a * n_items + b)
                state["n"] += len(a)
                if state["n"] >= flush_pairs:
                    state["codes"], state["counts"] = merge(state["codes"], state["counts"],
                                                            state["pending"])
                    state["pending"], state["n"] = [], 0
                d += 1

        carry_o = np.empty(0, dtype=np.int64)
        carry_i = np.empty(0, dtype=np.int64)
        for batch in batches:
            orders = np.concatenate([carry_o, batch["order_id"].to_numpy(np.int64)])
            items = np.concatenate([carry_i, batch["item"].to_numpy(np.int64)])
            if len(orders) == 0:
                continue
            # Keep the last order back: its rows may continue in the next batch.
            cut = int(np.searchsorted(orders, orders[-1], side="left"))
            process(orders[:cut], items[:cut])
            carry_o, carry_i = orders[cut:], items[cut:]
        process(carry_o, carry_i)
        codes, counts = merge(state["codes"], state["counts"], state["pending"])
        if len(codes):
            yield pd.DataFrame({"code": codes, "together": counts})

    return count


def basket_product_pairs(lines: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Pairs of distinct products (a < b) in at least ``min_support`` of shipped orders."""
    checkpoint_dir(lines.sparkSession)
    # Used for the order count, the product counts and the pair count: materialise once.
    baskets = (lines.select(F.col("sales_order_id").alias("order_id"), F.col("product_id"))
               .distinct().checkpoint(eager=True))
    n_orders = baskets.select("order_id").distinct().count()
    # A slightly low integer bound keeps every product that could qualify;
    # the final filter applies the exact support test.
    threshold = max(1, math.floor(min_support * n_orders) - 1)
    item_counts = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders_with"))
    frequent = item_counts.where(F.col("orders_with") >= threshold)
    # At most (basket rows / threshold) products survive: a proven bound.
    indexed = frequent.withColumn(
        "item", (F.row_number().over(Window.orderBy("product_id")) - 1).cast("long"))
    n_items = indexed.count()
    if n_items < 2:
        return _empty(lines)
    items = F.broadcast(indexed.select("product_id", "item"))
    coded = baskets.join(items, "product_id").select("order_id", "item")
    sorted_rows = (coded.repartition("order_id")
                   .sortWithinPartitions("order_id", "item"))
    pairs = sorted_rows.mapInPandas(_count_pairs(n_items), "code long, together long")
    totals = pairs.groupBy("code").agg(F.sum("together").alias("together"))
    keep = totals.where(F.col("together") >= threshold)
    decoded = keep.select((F.col("code") / F.lit(n_items)).cast("long").alias("ia"),
                          F.pmod("code", F.lit(n_items)).alias("ib"), "together")
    a = F.broadcast(indexed.select(F.col("item").alias("ia"), F.col("product_id").alias("product_a"),
                                   F.col("orders_with").alias("na")))
    b = F.broadcast(indexed.select(F.col("item").alias("ib"), F.col("product_id").alias("product_b"),
                                   F.col("orders_with").alias("nb")))
    out = decoded.join(a, "ia").join(b, "ib")
    together = F.col("together").cast("double")
    return out.select(
        "product_a", "product_b", F.col("together").cast("bigint"),
        (together / F.lit(float(n_orders))).alias("support"),
        (together / F.col("na").cast("double")).alias("confidence_ab"),
        (together / F.col("nb").cast("double")).alias("confidence_ba"),
    ).where(F.col("support") >= F.lit(min_support))


def _empty(lines: DataFrame) -> DataFrame:
    return lines.sparkSession.createDataFrame(
        [], "product_a bigint, product_b bigint, together bigint, support double, "
            "confidence_ab double, confidence_ba double")
