"""Cars that are offered more than once, under different listing ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import components
from ..operators.linkage import Trait, linked_pairs
from ..sources.tables import FEATURE_COLUMNS, read_table, spread_partitions
from ..workspace import shared_root
from .cleaning import CleaningDictionaries, clean_frame, load_dictionaries

#: What two listings of one car may differ by.  Prices are compared as logarithms: a quarter off the higher one.
TRAITS = [Trait("model"), Trait("year"), Trait("tax"), Trait("mpg", within=0.5), Trait("engine_size"),
          Trait("mileage", within=5000.0, needed=True), Trait("paint_quality", within=3.0), Trait("previous_owners"),
          Trait("has_damage"), Trait("transmission", typed=True), Trait("fuel_type", typed=True),
          Trait("price", within=0.2877, needed=True, evidence=False)]


def same_cars(listings: DataFrame, dicts: CleaningDictionaries) -> DataFrame:
    """``listing_id``, ``first_listing_id`` (the smallest one of the same car) and ``n_listings`` for each listing.

    Listings without gaps that agree in all but id and portal are one car whatever else is known.  They are
    joined first, so thousands of copies never meet in pairs.  Listings with little but a price stay alone.
    """
    shared_root(listings.sparkSession)
    told = [c for c in FEATURE_COLUMNS if c != "car_id"] + ["price"]
    full = reduce(Column.__and__, [F.col(c).isNotNull() for c in told])
    # the same numbers are written alike, whatever the sign of a zero
    alike = F.struct(*[(F.col(c) + F.lit(0.0) if listings.schema[c].dataType.typeName() == "double" else F.col(c)).alias(c) for c in told])
    twins = listings.withColumn("twin", F.when(full, F.to_json(alike)).otherwise(F.col("listing_id").cast("string"))).checkpoint()
    firsts = twins.groupBy("twin").agg(F.min("listing_id").alias("first"))
    cars = clean_frame(twins.join(firsts.select(F.col("first").alias("listing_id")), "listing_id", "left_semi"), dicts, drop_target=False)
    label = lambda c: F.regexp_replace(F.lower(c), "[^a-z]", "")
    records = cars.select("listing_id", *[c for c in told if c not in ("price", "transmission", "fuel_type")],
                          F.when(F.col("price") > 0, F.ln("price")).alias("price"), F.round("mpg").alias("mpg_rounded"),
                          label("transmission").alias("transmission"), label("fuel_type").alias("fuel_type")).checkpoint()
    links = linked_pairs(records, "listing_id", TRAITS, ["model", "year", "tax", "mpg_rounded", "engine_size"])
    groups = components(links).toDF("first", "component")
    placed = (twins.select("listing_id", "twin").join(firsts.hint("merge"), "twin").join(groups, "first", "left")
              .select("listing_id", F.coalesce("component", "first").alias("first_listing_id")).checkpoint())
    return placed.join(placed.groupBy("first_listing_id").agg(F.count(F.lit(1)).alias("n_listings")), "first_listing_id").select(
        "listing_id", "first_listing_id", "n_listings")


def relisted_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which portal listings offer the same car, although typed, priced and described differently."""
    return same_cars(spread_partitions(read_table(spark, data_dir, "portal_listings")), load_dictionaries(spark, data_dir))
