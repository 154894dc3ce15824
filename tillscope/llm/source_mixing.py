"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words. Among all ways to repeat or thin out a source's
documents that reach its target, the one closest to taking each document once (in relative
entropy, with a cap on repeats) gives a document of ``size`` words the rate
``min(cap, exp(multiplier * size))``. The multipliers solve a convex dual with one unknown per
source, found by Newton steps that each aggregate over the table of (source, size) counts. Rates
are then rounded to whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.operators.ranking import positions_within
from tillscope.session import checkpoint_reliably

MAX_STEPS = 60
TOLERANCE = 1e-6


def word_count(text: Column) -> Column:
    """Number of words (runs without white space) in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A non-null join key for a source name that may be null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def fill_targets(sources: DataFrame, total: float, cap: float) -> DataFrame:
    """Share ``total`` words among sources by ``weight``, none above ``cap`` times its size.

    What a full source cannot take is shared again by weight among the others. All sources that
    are not full get the same number of words per weight, so only that number is searched for.
    """
    level, full = 0.0, cap * F.col("source_size")
    while True:
        is_full = full <= level * F.col("weight")
        row = sources.agg(
            F.coalesce(F.sum(F.when(is_full, full)), F.lit(0.0)).alias("used"),
            F.sum(F.when(~is_full, F.col("weight"))).alias("weights"),
        ).first()
        rise = (total - row["used"]) / row["weights"] if row["weights"] else level
        if rise <= level * (1 + 1e-12):
            break
        level = rise
    return sources.withColumn("target", F.least(full, level * F.col("weight")).cast("double"))


def balance(cells: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """Rate of every (source, size) cell such that each source's expected words are its target.

    ``cells`` has ``key``, ``size`` and ``n_docs``; ``targets`` has ``key``, ``source_size`` and
    ``target``. Sizes are scaled by the source's mean so that all multipliers have one scale.
    """
    words = F.col("n_docs") * F.col("size")
    scale = cells.groupBy("key").agg(
        (F.sum(words) / F.sum("n_docs")).alias("mean_size"),
        (F.sum(words * F.col("size")) / F.sum(words)).alias("mean_by_word"),
    )
    free = (F.col("target") > 0) & (F.col("target") < cap * F.col("source_size"))
    state = checkpoint_reliably(
        targets.join(scale, "key").where(free).select(
            "key",
            "target",
            "mean_size",
            (F.log(F.col("target") / F.col("source_size")) * F.col("mean_size") / F.col("mean_by_word")).alias("multiplier"),
            F.lit(None).cast("double").alias("low"),
            F.lit(None).cast("double").alias("high"),
            F.lit(False).alias("done"),
        )
    )
    x = F.col("size") / F.col("mean_size")
    rate = F.least(F.lit(cap), F.exp(F.col("multiplier") * x))
    slope = F.when(rate < cap, words * x * rate).otherwise(0.0)
    for _ in range(MAX_STEPS):
        sums = (
            cells.join(state, "key")
            .groupBy("key", "target", "mean_size", "multiplier", "low", "high")
            .agg(F.sum(words * rate).alias("reached"), F.sum(slope).alias("slope"))
        )
        gap = F.col("target") - F.col("reached")
        low = F.when(gap >= 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(gap < 0, F.col("multiplier")).otherwise(F.col("high"))
        newton = F.col("multiplier") + F.try_divide(gap, F.col("slope"))
        inside = (newton > F.coalesce("low", newton - 1)) & (newton < F.coalesce("high", newton + 1))
        fallback = F.coalesce((F.col("low") + F.col("high")) / 2, F.col("low") + 1 + F.abs("low"), F.col("high") - 1 - F.abs("high"))
        done = F.abs(gap) <= TOLERANCE * F.col("target")
        state = checkpoint_reliably(
            sums.withColumns({"low": low, "high": high})
            .withColumn("next", F.when(inside, newton).otherwise(fallback))
            .select("key", "target", "mean_size", F.when(done, F.col("multiplier")).otherwise(F.col("next")).alias("multiplier"), "low", "high", done.alias("done"))
        )
        if state.where(~F.col("done")).isEmpty():
            break
    solved = state.select("key", "mean_size", "multiplier")
    return (
        cells.join(targets.select("key", "source_size", "target"), "key")
        .join(solved, "key", "left")
        .withColumn(
            "rate",
            F.when(F.col("target") <= 0, 0.0)
            .when(F.col("target") >= cap * F.col("source_size"), cap)
            .otherwise(rate),
        )
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, share: float = 1.5, cap: int = 2, doc_id: str = "doc_id",
    text: str = "text", source: str = "source", ties: str | None = None,
) -> DataFrame:
    """How many copies of each document make up a mix with the given source weights.

    ``weights`` has one row per source (``source``, ``weight`` above zero); documents of other
    sources are left out, and null is a source like any other. The mix has ``share`` times the
    words of all documents. Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target``, ``rate``, ``copies`` (0 to ``cap``) and ``taken`` (words, repeats counted).

    Documents are rounded in order of size with the fractions carried over, so a source misses
    its target by about half its longest document at most. Ties are ordered by a hash of the
    column ``ties`` (the id if none is named) and then by the id, which makes reruns agree. Texts without words are taken by the rate of size zero: once
    (never from a source without words). An empty table gives an empty result.
    """
    sized = checkpoint_reliably(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.col(source).alias("source"),
            source_key(F.col(source)).alias("key"),
            word_count(F.col(text)).alias("size"),
            F.xxhash64(ties or doc_id).alias("tie"),
        )
    )
    cells = checkpoint_reliably(sized.groupBy("key", "size").agg(F.count(F.lit(1)).alias("n_docs")))
    sizes = cells.groupBy("key").agg(F.sum(F.col("n_docs") * F.col("size")).alias("source_size"))
    sources = checkpoint_reliably(
        weights.select(source_key(F.col("source")).alias("key"), F.col("weight").cast("double").alias("weight")).join(sizes, "key")
    )
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = fill_targets(sources, share * total, float(cap))

    # Copies are the whole part of the rate, plus one whenever the running sum of fractions,
    # from the longest documents down, passes the next half.
    rates = balance(cells, targets, float(cap))
    fraction = F.col("rate") - F.floor("rate")
    earlier = Window.partitionBy("key").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    cell = F.concat_ws("/", "size", "key").alias("cell")
    rounding = rates.select(
        cell, "source_size", "target", "rate", fraction.alias("fraction"),
        (F.coalesce(F.sum(F.col("n_docs") * fraction).over(earlier), F.lit(0.0)) + 0.5).alias("carried"),
    )
    placed = positions_within(
        sized.select("doc_id", "source", "size", "tie", cell), "cell", [F.col("tie"), F.col("doc_id")], "place"
    )
    passed = F.floor(F.col("carried") + F.col("place") * F.col("fraction"))
    before = F.floor(F.col("carried") + (F.col("place") - 1) * F.col("fraction"))
    return (
        placed.join(rounding, "cell")
        .withColumn("copies", (F.floor("rate") + passed - before).cast("int"))
        .select(
            "doc_id", "source", "size", "source_size", "target", "rate", "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def cycling_weights(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), source: str = "source") -> DataFrame:
    """Every source with a weight; the weights repeat over the sources by name, null last."""
    names = docs.select(F.col(source).alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return names.select("source", F.get(F.array(*map(F.lit, weights)), place % len(weights)).alias("weight"))
