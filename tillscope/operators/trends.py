"""How sales move over time: price changes, unusual days, yearly changes, and a forecast per store.

Most work on daily totals, a small fraction of the lines: one row per item or store and day. Spans of
days are range frames over those rows, so no day is ever joined to the days around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.dates import parse_day_key
from tillscope.operators.joins import join_order_sales, join_sales
from tillscope.session import checkpoint_reliably

SPAN_DAYS = 28
HORIZON_DAYS = 28
#: 52 whole weeks, so that every span of it holds each weekday equally often.
YEAR_DAYS = 364
#: Days around the same day of earlier years that tell its season: three whole weeks.
SEASON_REACH = 10
#: A store with this many sales days in the year takes its weekday pattern half from all stores.
PATTERN_DAYS = 52


def price_change_effect(
    orders: DataFrame, lines: DataFrame, calendar: DataFrame, span_days: int = SPAN_DAYS
) -> DataFrame:
    """Each change of an item's price with its units and revenue in the spans before and after.

    An item's price on a day is the highest above zero that it sold at; days without one are skipped. A
    change is a day whose price differs from that of the item's last priced day. The span before ends
    the day before the change, the span after starts with it; changes whose spans reach beyond the first
    or last day of all sales are left out.
    """
    sales = join_sales(orders, lines.where(F.col("item_id").isNotNull()), calendar)
    daily = checkpoint_reliably(
        sales.groupBy("item_id", "date_id").agg(
            F.max(F.when(F.col("price") > 0, F.col("price"))).alias("new_price"),
            F.sum("quantity").alias("units"),
            F.sum("amount").alias("amount"),
        ).withColumn("day", F.unix_date(F.col("date_id").cast("date")))
    )
    first, last = daily.agg(F.min("day"), F.max("day")).first()

    by_day = Window.partitionBy("item_id").orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    before, after = by_day.rangeBetween(-span_days, -1), by_day.rangeBetween(0, span_days - 1)
    measured = daily.select(
        "item_id",
        F.col("date_id").alias("change_day"),
        "day",
        F.last("new_price", ignorenulls=True).over(earlier).alias("old_price"),
        "new_price",
        F.coalesce(F.sum("units").over(before), F.lit(0)).cast("long").alias("units_before"),
        F.sum("units").over(after).cast("long").alias("units_after"),
        F.coalesce(F.sum("amount").over(before), F.lit(0)).cast("decimal(28,2)").alias("amount_before"),
        F.sum("amount").over(after).cast("decimal(28,2)").alias("amount_after"),
    )
    return measured.where(
        (F.col("old_price") != F.col("new_price"))
        & F.col("day").between(F.lit(first) + span_days, F.lit(last) - span_days + 1)
    ).drop("day")


def forecast_store_sales(
    orders: DataFrame, lines: DataFrame, calendar: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """A forecast of every store's revenue on each calendar day of the last ``horizon_days``.

    The forecast is the store's average day of the year before, times its weekday's share, times the
    season. Weekday shares lean on those of all stores where a store has few sales days. The season is
    how much all stores sold around the same day of earlier years, against the year before that day.
    All of it comes from sales before the horizon. ``actual_amount`` stands beside the forecast.
    """
    totals = join_order_sales(orders, lines, calendar).groupBy("location_id", "date_id").agg(F.sum("amount").alias("amount"))
    daily = checkpoint_reliably(totals.withColumn("day", F.unix_date(F.col("date_id").cast("date"))))
    last = daily.agg(F.max("day")).first()[0]
    start = F.lit(last) - horizon_days + 1
    training = daily.where(F.col("day") < start)

    weekday = F.pmod("day", F.lit(7))
    recent = F.col("day") >= start - YEAR_DAYS
    amount = F.when(recent, F.col("amount").cast("double")).otherwise(0.0)
    by_weekday = F.array(*[F.sum(F.when(weekday == i, amount).otherwise(0.0)) for i in range(7)])
    stores = training.groupBy("location_id").agg(
        F.sum(amount).alias("year_amount"), F.count_if(recent).alias("n_days"), by_weekday.alias("own")
    )

    # From here on there is one row per day, so a window without partitions stays small.
    chain = training.groupBy("day").agg(F.sum("amount").cast("double").alias("amount"))
    by_day = Window.orderBy("day")
    year_before = F.sum("amount").over(by_day.rangeBetween(-YEAR_DAYS, -1)) / YEAR_DAYS
    full_year = F.col("day") >= F.min("day").over(by_day) + YEAR_DAYS
    horizon = F.explode(F.sequence(start, F.lit(last))).alias("day")
    apart = F.col("day") - F.col("past_day")
    season = (
        chain.select(F.col("day").alias("past_day"), F.when(full_year & (year_before > 0), F.col("amount") / year_before).alias("relative"))
        .select("past_day", "relative", horizon)
        .where((F.pmod(apart + SEASON_REACH, F.lit(YEAR_DAYS)) <= 2 * SEASON_REACH) & (apart > SEASON_REACH))
        .groupBy("day").agg(F.avg("relative").alias("season"))
    )
    all_stores = chain.where(recent).groupBy(weekday.alias("weekday")).agg(F.sum("amount").alias("sold"))
    shares = all_stores.select("weekday", (F.col("sold") / F.sum("sold").over(Window.partitionBy())).alias("usual_share"))
    days = (
        calendar.select("date_id", F.unix_date(parse_day_key("date_id")).alias("day"))
        .where(F.col("day").between(start, F.lit(last))).distinct()
        .withColumn("weekday", weekday).join(season, "day", "left").join(shares, "weekday", "left")
    )

    own_share = F.try_divide(F.get("own", F.col("weekday")), F.col("year_amount"))
    trust = F.col("n_days") / (F.col("n_days") + PATTERN_DAYS)
    share = trust * own_share + (1 - trust) * F.coalesce("usual_share", F.lit(1 / 7))
    predicted = F.col("year_amount") / (YEAR_DAYS / 7) * share * F.coalesce("season", F.lit(1.0))
    forecast = stores.select("*", horizon).join(F.broadcast(days), "day").select(
        "location_id", "date_id", F.coalesce(predicted, F.lit(0.0)).alias("predicted_amount")
    )
    actual = daily.where(F.col("day") >= start).select(F.col("location_id").alias("store"), F.col("date_id").alias("sold_on"), "amount")
    same = F.col("location_id").eqNullSafe(F.col("store")) & (F.col("date_id") == F.col("sold_on"))
    return forecast.join(actual, same, "left").select(
        "location_id", "date_id", F.coalesce("amount", F.lit(0)).cast("decimal(28,2)").alias("actual_amount"), "predicted_amount"
    )


def unusual_store_days(orders: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Store days whose revenue is below or above that of the same weekday in all 52 weeks before.

    A store's days are the calendar's from its first to its last sale; one without sales counts as 0, so
    closures and missing extracts show as lows. The first year of a store is only compared with.
    """
    totals = join_order_sales(orders, lines, calendar).groupBy("location_id", "date_id").agg(F.sum("amount").alias("amount"))
    daily = checkpoint_reliably(totals.withColumn("day", F.unix_date(F.col("date_id").cast("date"))))
    known = calendar.select(F.unix_date(parse_day_key("date_id")).alias("day")).distinct()
    every = daily.groupBy("location_id").agg(F.min("day"), F.max("day")).toDF("location_id", "first", "last").select(
        "location_id", F.explode(F.sequence("first", "last")).alias("day")
    ).join(known, "day", "left_semi")
    # Adding zeros instead of joining keeps sales without a store together.
    filled = every.withColumn("amount", F.lit(0).cast("decimal(28,2)")).unionByName(daily.select("location_id", "day", "amount"))
    filled = filled.groupBy("location_id", "day").agg(F.sum("amount").cast("decimal(28,2)").alias("amount"))

    same_weekday = Window.partitionBy("location_id", F.pmod("day", F.lit(7))).orderBy("day").rangeBetween(-YEAR_DAYS, -1)
    first = F.min("day").over(Window.partitionBy("location_id"))
    compared = filled.select(
        "*", first.alias("first"),
        F.min("amount").over(same_weekday).alias("lowest_before"), F.max("amount").over(same_weekday).alias("highest_before"),
    ).where(F.col("day") >= F.col("first") + YEAR_DAYS)
    kind = F.when(F.col("amount") < F.col("lowest_before"), "low").when(F.col("amount") > F.col("highest_before"), "high")
    return compared.withColumn("kind", kind).where("kind IS NOT NULL").select(
        "location_id", F.date_from_unix_date("day").cast("string").alias("date_id"), "kind", "amount", "lowest_before", "highest_before"
    )


def revenue_change_drivers(orders: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each item's change of revenue from year to year, split into volume, price and range.

    For an item that sold units in both years, ``volume_effect`` is what the change in units would have
    made at the old revenue per unit, to the cent, and ``price_effect`` is the rest. For all others the
    whole change is ``range_effect``. The three add up to the change. Only years that follow a year with
    sales are reported; sales without an item count as one item.
    """
    yearly = checkpoint_reliably(
        join_sales(orders, lines, calendar).groupBy("item_id", "the_year").agg(F.sum("quantity").alias("units"), F.sum("amount").alias("amount"))
    )
    years = {row.the_year for row in yearly.select("the_year").distinct().collect()}
    # Each year's figures serve twice: as that year's, and as those before the next year.
    sides = F.explode(F.array(*[
        F.struct((F.col("the_year") + ahead).alias("the_year"), F.lit(ahead == 1).alias("before")) for ahead in (0, 1)
    ])).alias("side")
    both = yearly.select("item_id", "units", "amount", sides).where(F.col("side.the_year").isin([y for y in years if y - 1 in years]))

    def side(value: str, before: bool, kind: str):
        return F.coalesce(F.sum(F.when(F.col("side.before") == before, F.col(value))), F.lit(0)).cast(kind)

    changes = both.groupBy("item_id", F.col("side.the_year").alias("the_year")).agg(
        side("amount", True, "decimal(28,2)").alias("previous_amount"), side("amount", False, "decimal(28,2)").alias("amount"),
        side("units", True, "decimal(12,0)").alias("old_units"), side("units", False, "decimal(12,0)").alias("new_units"),
    )
    change = (F.col("amount") - F.col("previous_amount")).cast("decimal(38,2)")
    stays = (F.col("old_units") > 0) & (F.col("new_units") > 0)
    # Half cents are rounded away from zero on whole numbers: a decimal quotient would be cut first.
    product = (F.col("previous_amount") * 100).cast("decimal(24,0)") * (F.col("new_units") - F.col("old_units"))
    divisor = 2 * F.col("old_units")
    raised = F.abs(product) * 2 + F.col("old_units")
    cents = F.signum(product).cast("decimal(1,0)") * ((raised - raised % divisor) / divisor).cast("decimal(30,0)")
    nothing = F.lit(0).cast("decimal(38,2)")
    volume = F.when(stays, (cents * F.lit("0.01").cast("decimal(3,2)")).cast("decimal(38,2)")).otherwise(nothing)
    return changes.withColumn("volume_effect", volume).select(
        "item_id", "the_year", "previous_amount", "amount", "volume_effect",
        F.when(stays, change - F.col("volume_effect")).otherwise(nothing).cast("decimal(38,2)").alias("price_effect"),
        F.when(stays, nothing).otherwise(change).alias("range_effect"),
    )
