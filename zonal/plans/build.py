"""The city's silver and gold tables for one data folder, built lazily.

``CityBuild`` wires the raw tables through the silver cleaning and the gold
aggregates. Silver tables come either straight from the raw tables (one lazy
plan per query, with filters and column pruning pushed into the raw scans) or
from silver tables a refresh has stored, which cuts the lineage of the big
district build. The zone grids are measured once per build.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from zonal.operators.spatial import ZoneGrid
from zonal.plans import gold, silver
from zonal.sources.tables import RawTables

SILVER_TABLES = (
    "zones", "blocks", "sales", "rents", "social_housing", "income", "green_spaces", "transit_stations",
    "bike_stations", "facilities", "monuments", "restaurants", "trees", "health", "cycle_lanes", "crime",
)


class CityBuild:
    def __init__(self, spark: SparkSession, data_dir: str, silver_dir: str | None = None,
                 like: "CityBuild | None" = None):
        """``like`` shares the zone table and grids another build of the same folder has already made."""
        self.spark = spark
        self.data_dir = data_dir
        self.silver_dir = silver_dir
        self.raw = RawTables(spark, data_dir)
        if like is not None:
            for name in ("zones", "district_grid", "blocks", "block_grid"):
                if name in like.__dict__:
                    self.__dict__[name] = like.__dict__[name]

    # -- silver -----------------------------------------------------------------------------
    def _stored(self, name: str) -> DataFrame | None:
        if self.silver_dir is None:
            return None
        return self.spark.read.parquet(f"{self.silver_dir}/{name}")

    def silver(self, name: str) -> DataFrame:
        """Silver table by name (see ``SILVER_TABLES``)."""
        return getattr(self, name)

    @cached_property
    def zones(self) -> DataFrame:
        """District polygons, stored once: every located layer and the gold table reads them."""
        from zonal.session import materialize

        return self._stored("zones") or materialize(silver.silver_zones(self.raw.districts))

    @cached_property
    def district_grid(self) -> ZoneGrid:
        return ZoneGrid(self.zones, "arrondissement", cells_per_zone=16)

    @cached_property
    def blocks(self) -> DataFrame:
        """Census-block polygons in WGS84, stored once (about a thousand rows, fixed)."""
        from zonal.session import materialize

        return self._stored("blocks") or materialize(silver.silver_blocks(self.raw.blocks))

    @cached_property
    def block_grid(self) -> ZoneGrid:
        return ZoneGrid(self.blocks, "code_iris")

    @cached_property
    def sales(self) -> DataFrame:
        return self._stored("sales") or silver.silver_sales(self.raw.mutations)

    @cached_property
    def rents(self) -> DataFrame:
        return self._stored("rents") or silver.silver_rents(self.raw.rent_refs)

    @cached_property
    def social_housing(self) -> DataFrame:
        return self._stored("social_housing") or silver.silver_social_housing(self.raw.social_programs)

    @cached_property
    def income(self) -> DataFrame:
        return self._stored("income") or silver.silver_income(self.raw.income_blocks)

    @cached_property
    def green_spaces(self) -> DataFrame:
        return self._stored("green_spaces") or silver.silver_green_spaces(
            self.raw.layer("green_spaces"), self.district_grid
        )

    @cached_property
    def transit_stations(self) -> DataFrame:
        return self._stored("transit_stations") or silver.silver_transit_stations(
            self.raw.layer("transit_stations"), self.district_grid
        )

    @cached_property
    def bike_stations(self) -> DataFrame:
        return self._stored("bike_stations") or silver.silver_bike_stations(self.raw.layer("bike_stations"))

    @cached_property
    def facilities(self) -> DataFrame:
        return self._stored("facilities") or silver.silver_facilities(self.raw.facilities, self.district_grid)

    @cached_property
    def monuments(self) -> DataFrame:
        return self._stored("monuments") or silver.silver_monuments(self.raw.layer("monuments"), self.district_grid)

    @cached_property
    def restaurants(self) -> DataFrame:
        return self._stored("restaurants") or silver.silver_restaurants(
            self.raw.layer("restaurants"), self.district_grid
        )

    @cached_property
    def trees(self) -> DataFrame:
        return self._stored("trees") or silver.silver_trees(self.raw.trees)

    @cached_property
    def health(self) -> DataFrame:
        return self._stored("health") or silver.silver_health(self.raw.practitioners, self.district_grid)

    @cached_property
    def cycle_lanes(self) -> DataFrame:
        return self._stored("cycle_lanes") or silver.silver_cycle_lanes(
            self.raw.layer("cycle_lanes"), self.district_grid
        )

    @cached_property
    def crime(self) -> DataFrame:
        stored = self._stored("crime")
        if stored is not None:
            return stored
        # the distinct indicator names (a handful) fix the columns of the pivot
        found = [
            r["indicator"]
            for r in silver.crime_indicators(self.raw.crime_rates).orderBy("first_line", "indicator").collect()
        ]
        return silver.silver_crime(self.raw.crime_rates, silver.crime_column_order(found))

    @cached_property
    def noise(self) -> DataFrame:
        return self._stored("noise") or silver.silver_noise(self.raw.noise_levels)

    @cached_property
    def air_exposure(self) -> DataFrame:
        return self._stored("air_exposure") or silver.silver_air_exposure(self.raw.air_exposure)

    # -- gold -------------------------------------------------------------------------------
    @cached_property
    def gold_prices(self) -> DataFrame:
        return gold.gold_prices(self.sales)

    @cached_property
    def gold_rents(self) -> DataFrame:
        return gold.gold_rents(self.rents)

    @cached_property
    def gold_social_housing(self) -> DataFrame:
        return gold.gold_social_housing(self.social_housing)

    @cached_property
    def gold_income(self) -> DataFrame:
        return gold.gold_income(self.income)

    @cached_property
    def gold_housing_pressure(self) -> DataFrame:
        return gold.gold_housing_pressure(self.zones, self.gold_prices, self.gold_income)

    @cached_property
    def gold_amenities(self) -> DataFrame:
        return gold.gold_amenities(self.zones, self.facilities, self.restaurants, self.monuments)

    @cached_property
    def gold_green(self) -> DataFrame:
        return gold.gold_green(self.zones, self.green_spaces, self.trees, self.health)

    @cached_property
    def gold_mobility(self) -> DataFrame:
        return gold.gold_mobility(
            self.zones, self.district_grid, self.transit_stations, self.bike_stations, self.cycle_lanes
        )

    @cached_property
    def gold_zones(self) -> DataFrame:
        """The 20-row district table with scores, materialised once in the checkpoint folder."""
        from zonal.session import materialize

        filled = materialize(gold.assemble_zones(
            self.zones,
            [
                self.gold_prices, self.gold_rents, self.gold_social_housing, self.gold_income,
                self.gold_housing_pressure, self.gold_amenities, self.gold_green, self.gold_mobility,
            ],
        ))  # stored before the scores, whose minima and maxima read it again
        return materialize(gold.add_scores(filled).select(*gold.GOLD_ZONE_COLUMNS))

    @cached_property
    def gold_blocks(self) -> DataFrame:
        return gold.gold_blocks(self.sales, self.blocks, self.block_grid)

    def zones_with_geometry(self) -> DataFrame:
        return self.gold_zones.join(self.zones.select("arrondissement", "geometry"), "arrondissement", "left")
