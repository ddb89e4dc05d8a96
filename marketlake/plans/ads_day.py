"""Daily ad run over log files: one day's requests to region reports and user profiles.

Every table is kept by day, and a run replaces the partitions of its own day only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.geo import geohash
from marketlake.operators.graph import connected_components
from marketlake.plans import ads
from marketlake.sources.files import read_json, replace_day
from marketlake.sources.tables import SCHEMAS, load
from marketlake.streaming.io import read_log


def business_areas(spark: SparkSession, out: str) -> DataFrame:
    """The areas of all map cells that any day's run has resolved."""
    return read_log(spark, f"{out}/areas", "geohash string, areas string, dt date")


def ad_day(spark: SparkSession, logs: str, root: str, out: str, dt: str) -> DataFrame:
    """Runs one local date from the JSON lines in ``logs`` and returns its user profiles.

    IP ranges and geocoder replies come from the tables in ``root``.  People are
    linked by this day's requests alone.  Requests with an unreadable date or without
    any device id are set aside.
    """
    ranges = load(spark, root, "ip_ranges").withColumn("geohash", geohash("longitude", "latitude"))
    placed = ads.load_day(read_json(spark, logs, SCHEMAS["ad_log"]), ranges, dt, out, [*ads.PLACE_COLUMNS, "geohash"])
    replace_day(placed.groupBy("region", "city").agg(F.count(F.lit(1)).alias("requests")), f"{out}/region_counts", dt)
    replace_day(ads.region_kpis(placed), f"{out}/region_kpis", dt)

    nothing = spark.createDataFrame([], "geohash string, areas string")
    areas = replace_day(ads.resolve_areas(ads.point_cells(placed), load(spark, root, "geo_replies"), nothing), f"{out}/day_areas", dt)
    known = business_areas(spark, out).where(F.col("dt") != F.lit(dt).cast("date"))
    replace_day(areas.drop("dt").join(known, "geohash", "left_anti"), f"{out}/areas", dt)

    tagged = replace_day(ads.event_tags(placed, areas), f"{out}/tags", dt)
    replace_day(tagged.where("main_id is null").select("uuid"), f"{out}/without_device", dt)
    people = connected_components(*ads.id_links(placed))
    profiles = ads.person_profiles(tagged.where("main_id is not null"), people)
    return replace_day(profiles.select("component", "main_id", "tags", "requests"), f"{out}/profiles", dt)
