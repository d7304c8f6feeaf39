"""Hourly bicycle traffic from overlapping counter polls.

Consecutive polls report the same hours again, sometimes with a corrected count.
The stream appends every usable reading to a table through the exactly-once file
sink; the newest reading of an hour is chosen when the table is read. So late
polls, and polls landed twice, need no streaming state and change no result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonal.operators.median import median_by
from zonal.operators.nearest import with_nearest_distance
from zonal.session import materialize
from zonal.streaming.feeds import counter_readings
from zonal.streaming.history import check_not_rewritten, read_polls_stream, utc_wall_clock

#: Turns the median of absolute deviations into the standard deviation of normally distributed values.
NORMAL_SPREAD = 1.4826


def run_readings(
    spark: SparkSession, source: str, table_path: str, checkpoint_path: str,
    readings_of: Callable[[DataFrame], DataFrame] = counter_readings,
) -> DataFrame:
    """Append the readings of all polls landed since the last run, then return the table of readings."""
    check_not_rewritten(spark, source, checkpoint_path)
    readings = readings_of(read_polls_stream(spark, source))
    query = (
        readings.writeStream.format("parquet").outputMode("append").queryName(readings_of.__name__)
        .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start(table_path)
    )
    query.awaitTermination()
    return spark.read.schema(readings.schema).parquet(table_path)


def hourly_traffic(readings: DataFrame) -> DataFrame:
    """Count of every counter and hour from its newest reading: by poll time, poll id, then place in the payload."""
    newest = F.max_by(F.struct("nom_compteur", "passages"), F.struct("polled_at", "poll_id", "position"))
    return readings.groupBy("id_compteur", "heure").agg(newest.alias("_r")).select("id_compteur", "heure", "_r.*")


def unusual_hours(traffic: DataFrame, zone: str = "Europe/Paris", times: float = 3.0) -> DataFrame:
    """Compare each hour of a counter with the median of the same weekday and hour, and mark the unusual ones.

    An hour is unusual if it is further from that median than ``times`` the counter's usual spread, a robust
    standard deviation. Weekday and hour are local. With fewer than three hours to compare it stays open (null).
    """
    local = F.from_utc_timestamp(utc_wall_clock("heure", traffic.sparkSession.conf.get("spark.sql.session.timeZone")), zone)
    rows = materialize(traffic.select("id_compteur", "heure", "passages", (F.weekday(local) * 24 + F.hour(local)).alias("slot")))
    slot = ["id_compteur", "slot"]
    usual = median_by(rows, slot, {"attendu": "passages"}).join(rows.groupBy(*slot).agg(F.count("*").alias("n")), slot)
    judged = materialize(rows.join(usual, slot).withColumn("ecart", F.col("passages") - F.col("attendu")))
    spread = median_by(judged.where("n >= 3"), ["id_compteur"], {"spread": F.abs("ecart")})
    unusual = F.when(F.col("n") >= 3, F.abs("ecart") > times * NORMAL_SPREAD * F.col("spread"))
    return judged.join(spread, "id_compteur", "left").select(
        "id_compteur", "heure", "passages", "attendu", "ecart", unusual.alias("inhabituelle"))


def _latest_before(readings: DataFrame, traffic: DataFrame) -> DataFrame:
    """Add ``heure`` and ``passages`` of the counter's latest hour that is not after ``polled_at``.

    Each day of a counter is put in time order by itself, and begins with the last hour of the days before.
    """
    day = lambda c: F.floor(F.unix_seconds(c) / 86400).alias("day")
    hour = F.struct("heure", "passages")
    counts = traffic.select("id_compteur", day("heure"), F.col("heure").alias("at"), hour.alias("hour"))
    asked = readings.select("*", day("polled_at"))
    columns = F.struct(*readings.columns)
    events = counts.withColumn("reading", F.lit(None).cast(asked.select(columns.alias("r")).schema["r"].dataType)).unionByName(
        asked.select("id_compteur", "day", F.col("polled_at").alias("at"), F.lit(None).cast(counts.schema["hour"].dataType).alias("hour"),
                     columns.alias("reading")))
    so_far = Window.partitionBy("id_compteur", "day").orderBy("at", F.col("reading").isNotNull())
    same_day = events.withColumn("hour", F.last("hour", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0))).where(
        "reading is not null")
    days = counts.groupBy("id_compteur", "day").agg(F.max("hour").alias("last")).join(
        asked.select("id_compteur", "day").distinct(), ["id_compteur", "day"], "full")
    earlier = Window.partitionBy("id_compteur").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("id_compteur", "day", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    return same_day.join(before, ["id_compteur", "day"], "left").select("reading.*", F.coalesce("hour", "before").alias("hour")).select(
        *readings.columns, "hour.heure", "hour.passages")


def bikes_and_traffic(stations: DataFrame, counters: DataFrame, traffic: DataFrame) -> DataFrame:
    """Each reading of a bike-share station next to the latest earlier count of the nearest bicycle counter.

    ``stations`` are station readings, ``counters`` positions of counters, ``traffic`` their hourly counts. Without a position or
    any counter that counts, the counter's columns are null; without an earlier hour, ``heure`` and ``passages`` are.
    """
    traffic = materialize(traffic.select("id_compteur", "heure", "passages"))
    counting = counters.join(traffic.select("id_compteur").distinct(), "id_compteur", "left_semi")
    newest = F.max_by(F.struct("polled_at", "velos", "longitude", "latitude"), "position")
    readings = materialize(stations.groupBy("poll_id", "stationcode").agg(newest.alias("r")).select("poll_id", "stationcode", "r.*"))
    place = ["longitude", "latitude"]
    near = materialize(with_nearest_distance(readings.select(*place).distinct().dropna(), counting, "distance_m", "id_compteur"))
    matched = readings.join(near, place, "left").select(
        "poll_id", "stationcode", "polled_at", F.col("velos").alias("velos_dispo"), "id_compteur", "distance_m")
    return _latest_before(matched, traffic)
