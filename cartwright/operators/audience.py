"""Active users from stored daily sketches, and what the properties of events hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: 2^14 registers: a standard error of 0.8 percent in 16 KB a day at most.
SKETCH_SIZE = 14
SPANS = {"users_1d": 1, "users_7d": 7, "users_30d": 30}


def store_daily_users(events: DataFrame, path: str) -> None:
    """Write one sketch of the users of each UTC day, replacing days that are stored already and given again."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int")).cast("string")
    known = events.where("user_id is not null and ts is not null")
    sketches = known.groupBy(day.alias("day")).agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("users"))
    writer = sketches.write.mode("overwrite").partitionBy("day")
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)


def trailing_active_users(spark: SparkSession, path: str) -> DataFrame:
    """Estimated users of each day and of the 7 and 30 days that end with it, from stored sketches alone.

    Every calendar day from the first through the last has a row.  Merging a
    sketch twice changes nothing.
    """
    sketches = spark.read.schema("users binary, day string").parquet(path).withColumn("date", F.col("day").cast("date"))
    span = sketches.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("date"))
    back = F.explode(F.sequence(F.lit(0), F.lit(max(SPANS.values()) - 1))).alias("back")
    asked = days.select("date", back).withColumn("seen", F.date_sub("date", F.col("back")))
    found = asked.join(sketches.select(F.col("date").alias("seen"), "users"), "seen", "left")
    counts = [
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("back") < n, F.col("users")))), F.lit(0)).alias(name)
        for name, n in SPANS.items()
    ]
    return found.groupBy("date").agg(*counts).select(F.col("date").cast("string").alias("day"), *SPANS)


def event_props_profile(events: DataFrame) -> DataFrame:
    """Per top-level key of the events' JSON properties: how often it is there and filled, and with which types.

    Types are found in the data by parsing each text into a variant.  Texts that
    are no JSON object are counted under a NULL property.  Keys of one object
    are counted once.
    """
    # Distinct texts are parsed once; most events repeat few of them.
    texts = events.groupBy("props").agg(F.count("*").alias("n"))
    total = texts.agg(F.sum("n").alias("all_events"))
    parsed = texts.where("props is not null").withColumn("value", F.try_parse_json("props"))
    # The parser stops after the first value. Only a text that is one value whole also parses inside a list and an object.
    whole = [F.try_parse_json(F.concat(F.lit(a), "props", F.lit(b))).isNotNull() for a, b in (("[", "]"), ('{"v":', "}"))]
    is_object = F.coalesce(F.schema_of_variant("value").startswith("OBJECT"), F.lit(False)) & whole[0] & whole[1]
    parsed = parsed.withColumn("is_object", is_object)
    fields = parsed.where("is_object").lateralJoin(
        parsed.sparkSession.tvf.variant_explode(F.col("value").outer()).select(F.col("key").alias("property"), F.col("value").alias("held"))
    )
    kind = F.schema_of_variant("held")
    named = (
        F.when(kind == "VOID", "null")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "STRING", "string")
        .otherwise("number")
    )
    keys = fields.select("property", "n", named.alias("kind")).groupBy("property").agg(
        F.sum("n").alias("events"),
        F.coalesce(F.sum(F.when(F.col("kind") != "null", F.col("n"))), F.lit(0)).alias("filled"),
        F.array_sort(F.collect_set("kind")).alias("types"),
    )
    broken = parsed.where("not is_object").agg(F.sum("n").alias("events")).where("events is not null")
    broken = broken.select(
        F.lit(None).cast("string").alias("property"), "events", F.lit(0).cast("long").alias("filled"), F.array().cast("array<string>").alias("types")
    )
    rows = keys.unionByName(broken).crossJoin(F.broadcast(total))
    return rows.select("property", "events", "filled", "types", (F.col("filled") / F.col("all_events")).alias("fill_rate"))
