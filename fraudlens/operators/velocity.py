"""Activity of a card shortly before each of its authorizations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions import codes

DAY = 86_400
WINDOWS = (("10m", 600), ("1h", 3_600), ("24h", DAY))


def seconds_of(ts: str) -> Column:
    """Seconds since 1970 of a time without a zone."""
    return (F.unix_date(F.to_date(ts)).cast("long") * DAY + F.hour(ts) * 3_600 + F.minute(ts) * 60
            + F.second(ts))


def card_velocity(auths: DataFrame) -> DataFrame:
    """Per authorization, counts and amounts of the card's earlier ones in three windows.

    Takes replay-free rows with ``auth_id``, ``card_token``, ``event_ts``,
    ``amount``, ``outcome_code`` and ``merchant_id``. Authorizations of the
    same second do not count. No window is longer than a day, so each card is
    split by day and a day also sees the rows of the day before: a busy card
    is spread over as many tasks as it has days.
    """
    rows = auths.select("auth_id", "card_token", "event_ts", seconds_of("event_ts").alias("at"),
                        F.coalesce("amount", F.lit(0)).cast("decimal(19,2)").alias("amount"),
                        codes.in_codes("outcome_code", codes.DECLINE_CODES).cast("long").alias("declined"),
                        codes.blank_to_null("merchant_id").alias("merchant"))
    rows = rows.withColumn("day", F.floor(F.col("at") / DAY))
    seen = rows.withColumn("one", F.lit(1)).select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("later"))
    seen = seen.withColumn("day", F.col("day") + F.col("later"))
    # The last authorization of the card's previous active day, at any distance.
    days = rows.groupBy("card_token", "day").agg(F.max("at").alias("at"))
    before = days.withColumn("at", F.lag("at").over(Window.partitionBy("card_token").orderBy("day"))).where("at is not null")
    seen = (seen.unionByName(before.withColumn("one", F.lit(0)).withColumn("later", F.lit(1)), allowMissingColumns=True)
            .repartition("card_token", "day"))

    # A merchant counts from an authorization on until its next one or a day
    # later, so the merchants of a window are the spells open at that time.
    visits = Window.partitionBy("card_token", "day", "merchant").orderBy("at")
    earlier = F.lag("at").over(visits)
    starts = F.col("merchant").isNotNull() & (F.col("one") == 1) & (earlier.isNull() | (earlier < F.col("at")))
    seen = (seen.withColumn("starts", starts)
            .withColumn("next_at", F.min("at").over(visits.rangeBetween(1, Window.unboundedFollowing))))
    point = lambda at, step, end: F.struct(at.alias("time"), step.cast("long").alias("step"), F.lit(end).alias("is_end"))
    opened = point(F.col("at"), F.col("starts"), False)
    closed = point(F.least("next_at", F.col("at") + DAY), F.lit(-1), True)
    seen = seen.withColumn("point", F.explode(F.when(F.col("starts"), F.array(opened, closed)).otherwise(F.array(opened))))
    seen = seen.select("*", "point.*").withColumn("one", F.when(F.col("is_end"), 0).otherwise(F.col("one")).cast("long"))

    timeline = Window.partitionBy("card_token", "day").orderBy("time")
    past = timeline.rangeBetween(Window.unboundedPreceding, -1)
    counted = F.col("one") == 1
    total = lambda value, seconds: F.coalesce(F.sum(F.when(counted, value)).over(timeline.rangeBetween(-seconds, -1)), F.lit(0))
    out = seen.select(
        "auth_id", "card_token", "event_ts", "one", "later",
        *[total(F.col("one"), s).alias(f"count_{n}") for n, s in WINDOWS],
        *[total(F.col("amount"), s).cast("decimal(29,2)").alias(f"amount_{n}") for n, s in WINDOWS],
        total(F.col("declined"), DAY).alias("decline_count_24h"),
        F.coalesce(F.sum("step").over(past), F.lit(0)).alias("merchant_count_24h"),
        (F.col("time") - F.max(F.when(~F.col("is_end"), F.col("time"))).over(past)).alias("seconds_since_previous"))
    return out.where("one = 1 and later = 0").drop("one", "later")
