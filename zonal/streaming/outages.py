"""When bike-share stations stood empty or full.

The stream appends every station reading of the landed polls to a table; outages are
read from it. So late polls and polls landed twice need no streaming state and change no
result. Readings are first joined to stretches within a day, and only these few are put in
order per station, so a long history of one station doesn't have to be sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonal.streaming.feeds import parsed, record_field


def station_readings(polls: DataFrame) -> DataFrame:
    """One row per record with a station code in a usable station poll; works on a table and on a stream."""
    records = parsed(polls.where(F.col("feed") == "stations")).select(
        "polled_at", "poll_id", F.posexplode("_records").alias("position", "_r"))
    r = F.col("_r")
    return records.select(
        record_field(r, "stationcode", "string").alias("stationcode"),
        record_field(r, "numbikesavailable", "int").alias("velos"),
        record_field(r, "numdocksavailable", "int").alias("places"),
        record_field(r, "coordonnees_geo.lon", "double").alias("longitude"),
        record_field(r, "coordonnees_geo.lat", "double").alias("latitude"),
        "polled_at", "poll_id", "position",
    ).where("stationcode is not null")


def _stretches(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Join rows (keys, ``out``, ``debut``, ``n``) that follow each other in time and agree in ``out``."""
    in_time = Window.partitionBy(*keys).orderBy("debut")
    changed = F.coalesce(F.lag("out").over(in_time) != F.col("out"), F.lit(True))
    numbered = rows.withColumn("_changed", changed.cast("int")).withColumn("_stretch", F.sum("_changed").over(in_time))
    return numbered.groupBy(*keys, "_stretch").agg(
        F.any_value("out").alias("out"), F.min("debut").alias("debut"), F.sum("n").alias("n")).drop("_stretch")


def station_outages(readings: DataFrame) -> DataFrame:
    """Unbroken runs of readings without bikes (``vide``) or without free docks (``pleine``) of every station.

    ``fin`` is the time of the first reading afterwards, null while the run lasts. Readings without the count in question
    play no part. Of several readings of a station at one time the one of the largest poll counts, and in it the last.
    """
    counts = F.array(*(F.struct(F.lit(name).alias("etat"), F.col(c).alias("nombre")) for name, c in (("vide", "velos"), ("pleine", "places"))))
    known = readings.select("stationcode", "polled_at", "poll_id", "position", F.inline(counts)).where("nombre is not null")
    station = ["stationcode", "etat"]
    single = known.groupBy(*station, F.col("polled_at").alias("debut")).agg(
        F.max_by(F.col("nombre") == 0, F.struct("poll_id", "position")).alias("out"), F.lit(1).cast("long").alias("n"))
    daily = _stretches(single.withColumn("_day", F.floor(F.unix_seconds("debut") / 86400)), [*station, "_day"]).drop("_day")
    following = F.lead("debut").over(Window.partitionBy(*station).orderBy("debut"))
    return _stretches(daily, station).withColumn("fin", following).where("out").select(
        *station, "debut", "fin", F.col("n").alias("nb_releves"))
