"""Market-basket analysis: frequent item sets, association rules and basket suggestions.

A basket is the set of distinct non-NULL items on one order's lines. Frequent sets are mined
with Spark MLlib's parallel FP-growth, which shards the conditional trees by item across the
cluster.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.operators.joins import SHUFFLE_BUILD, broadcast_if_bounded, join_order_calendar
from tillscope.session import checkpoint_reliably

# Most rules sent to every task. A rule is some hundred bytes.
RULES_BROADCAST_MAX_ROWS = 100_000


def baskets(lines: DataFrame) -> DataFrame:
    """One row per order with at least one item: (order_number, items)."""
    return (
        lines.where(F.col("item_id").isNotNull())
        .groupBy("order_number")
        .agg(F.collect_set("item_id").alias("items"))
    )


def fit_item_sets(
    basket_df: DataFrame, min_support: float = 0.01, min_confidence: float = 0.1
) -> FPGrowthModel:
    """Fit FP-growth over a basket DataFrame with an ``items`` array column."""
    return FPGrowth(
        itemsCol="items",
        predictionCol="suggestions",
        minSupport=min_support,
        minConfidence=min_confidence,
    ).fit(basket_df)


def frequent_item_sets(lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Item sets contained in at least ``min_support`` of the baskets, with their frequency."""
    model = fit_item_sets(baskets(lines), min_support)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq")
    )


def item_association_rules(
    lines: DataFrame, min_support: float = 0.01, min_confidence: float = 0.1
) -> DataFrame:
    """Rules antecedent -> consequent with confidence, lift and support."""
    model = fit_item_sets(baskets(lines), min_support, min_confidence)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("lift").cast("double").alias("lift"),
        F.col("support").cast("double").alias("support"),
    )


def basket_item_suggestions(
    lines: DataFrame, min_support: float = 0.01, min_confidence: float = 0.1
) -> DataFrame:
    """For each basket, the consequents of rules whose antecedent it contains, minus its items.

    Baskets meet rules in a join on the rule's smallest antecedent item. Rules are few as a rule and
    then go to the baskets, which would else be shuffled whole once per item; a larger number stays
    distributed. Baskets without a matching rule get an empty list. The
    baskets feed both the fit and the join, so they are built once and checkpointed.
    """
    b = checkpoint_reliably(baskets(lines))
    rules = fit_item_sets(b, min_support, min_confidence).associationRules.select(
        "antecedent", F.col("consequent")[0].alias("consequent"), F.array_min("antecedent").alias("item")
    )
    rules = broadcast_if_bounded(checkpoint_reliably(rules), RULES_BROADCAST_MAX_ROWS)
    found = (
        b.select("order_number", "items", F.explode("items").alias("item"))
        .join(rules, "item")
        .where(F.size(F.array_except("antecedent", "items")) == 0)
        .where(~F.array_contains("items", F.col("consequent")))
        .groupBy("order_number")
        .agg(F.array_sort(F.collect_set("consequent")).alias("suggestions"))
    )
    return b.select("order_number").join(found, "order_number", "left").select(
        "order_number", F.coalesce("suggestions", F.array().cast("array<string>")).alias("suggestions")
    )


def contained_sets(basket_df: DataFrame, sets: DataFrame) -> DataFrame:
    """``order_number`` and ``set`` for every one of the item sets that a basket contains.

    ``sets`` has sorted arrays ``items``, and each beginning of a set is a set of its own, as is the case
    for frequent sets. They form a prefix tree, and all baskets go down it one level at a time: a set
    that a basket holds is continued only by the basket's own later items, and an equal join on the
    longer set tells whether that one exists. No basket is tested against sets it shares nothing with.
    """
    sets = checkpoint_reliably(sets.select(F.col("items").alias("set"), F.size("items").alias("n")))
    single = sets.where("n = 1").select(F.col("set")[0].alias("item"))
    known = (
        basket_df.select("order_number", F.explode("items").alias("item")).join(single, "item")
        .groupBy("order_number").agg(F.array_sort(F.collect_list("item")).alias("items"))
    )

    def continued(beginning: str, later: str) -> DataFrame:
        """Each basket's sets made one item longer, with the items that may follow."""
        place = F.posexplode(later).alias("place", "item")
        return held.select("order_number", beginning, later, place).select(
            "order_number",
            F.concat(beginning, F.array("item")).alias("set"),
            F.slice(later, F.col("place") + 2, F.size(later)).alias("later"),
        )

    held = known.select("order_number", F.array().cast("array<string>").alias("set"), F.col("items").alias("later"))
    held = checkpoint_reliably(continued("set", "later"))
    found = held.select("order_number", "set")
    for n in range(2, (sets.agg(F.max("n")).first()[0] or 0) + 1):
        held = checkpoint_reliably(continued("set", "later").join(sets.where(F.col("n") == n).select("set"), "set"))
        found = found.unionByName(held.select("order_number", "set"))
    return found


def store_basket_mix(
    orders: DataFrame, lines: DataFrame, calendar: DataFrame, min_support: float = 0.01
) -> DataFrame:
    """Per store and month, how many baskets hold each frequent item set, and their share.

    Sets are frequent among the baskets of all stores. A basket counts once in every store and month that
    its headers name. Sets that no basket of a store and month holds have no row there.
    """
    b = checkpoint_reliably(baskets(lines))
    # A little below the support, since the share of a whole number of baskets may be rounded up.
    least = min_support * b.count() * (1 - 1e-12)
    sets = fit_item_sets(b, min_support * (1 - 1e-12)).freqItemsets.where(F.col("freq") >= least)
    held = contained_sets(b, sets.select(F.array_sort("items").alias("items")))
    every = b.select("order_number", F.array().cast("array<string>").alias("set"))

    places = join_order_calendar(orders, calendar).select("order_number", "location_id", "year_month").distinct()
    counts = (
        held.unionByName(every).join(places.hint(SHUFFLE_BUILD), "order_number")
        .groupBy("location_id", "year_month", F.col("set").alias("items"))
        .agg(F.count(F.lit(1)).alias("holding_count"))
    )
    # Every basket holds the empty set, whose count is that of all baskets there.
    there = Window.partitionBy("location_id", "year_month")
    total = F.max(F.when(F.size("items") == 0, F.col("holding_count"))).over(there)
    return counts.withColumn("basket_count", total).where(F.size("items") > 0).select(
        "location_id", "year_month", "items", "basket_count", "holding_count",
        (F.col("holding_count") / F.col("basket_count")).alias("share"),
    )
