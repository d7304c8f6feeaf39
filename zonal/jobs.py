"""Ready-to-run jobs: each takes a session and the folder of raw tables.

These are the entry points a scheduler or a notebook calls, for example::

    from zonal import jobs
    jobs.gold_zones(spark, "s3://bucket/city/raw")

Queries with parameters run here with their usual defaults; the functions in
``zonal.plans.analysis`` take any parameters. Jobs that publish tables write
under the session's checkpoint folder (``spark.checkpoint.dir``) unless a
target folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonal.plans import analysis, environment, green, whole_sales
from zonal.plans import gold as gold_plans
from zonal.plans.build import CityBuild
from zonal.plans.silver import point_coordinates
from zonal.sources.tables import RawTables


def _b(spark: SparkSession, data_dir: str):
    return CityBuild(spark, data_dir)  # new on every call, so that each run reads the current files


# --- silver ---------------------------------------------------------------------------------
def _silver(spark: SparkSession, data_dir: str, name: str, drop_geometry: bool = False) -> DataFrame:
    from zonal.plans.publish import store_silver

    stored = store_silver(spark, data_dir, name)
    return stored.drop("geometry") if drop_geometry else stored


def silver_sales(spark, data_dir):
    """Residential sale lines of the city, cleaned and stored as the silver sales table."""
    return _silver(spark, data_dir, "sales")


def silver_rents(spark, data_dir):
    """Regulated reference rents with district and position, rows without a reference rent dropped; stored."""
    return _silver(spark, data_dir, "rents")


def silver_social_housing(spark, data_dir):
    """Financed social-housing programmes with the district read from free text; stored."""
    return _silver(spark, data_dir, "social_housing")


def silver_income(spark, data_dir):
    """Income statistics of the city's census blocks, decimal-comma text parsed; stored."""
    return _silver(spark, data_dir, "income")


def silver_zones(spark, data_dir):
    """District polygons with number, commune code, name and area; stored."""
    return _silver(spark, data_dir, "zones")


def silver_blocks(spark, data_dir):
    """City census-block polygons converted from Lambert-93 to WGS84; stored."""
    return _silver(spark, data_dir, "blocks")


def silver_green_spaces(spark, data_dir):
    """Green spaces, once per district their polygon touches, whole area each time; stored."""
    return _silver(spark, data_dir, "green_spaces", drop_geometry=True)


def silver_transit_stations(spark, data_dir):
    """Transit stations strictly inside a district, tagged with it; stored."""
    return _silver(spark, data_dir, "transit_stations", drop_geometry=True)


def silver_bike_stations(spark, data_dir):
    """Bike-share stations of the city's communes with capacity and position; stored."""
    return _silver(spark, data_dir, "bike_stations", drop_geometry=True)


def silver_facilities(spark, data_dir):
    """City facilities reprojected to WGS84 and tagged with the district that contains them; stored."""
    return _silver(spark, data_dir, "facilities", drop_geometry=True)


def silver_monuments(spark, data_dir):
    """Listed monuments with a position, tagged with their district; stored."""
    return _silver(spark, data_dir, "monuments", drop_geometry=True)


def silver_restaurants(spark, data_dir):
    """Restaurants and bars strictly inside a district, with name and cuisine; stored."""
    return _silver(spark, data_dir, "restaurants", drop_geometry=True)


def silver_crime(spark, data_dir):
    """Department crime rates pivoted to one row per year, first usable rate per indicator; stored."""
    return _silver(spark, data_dir, "crime")


def silver_trees(spark, data_dir):
    """Trees with the district read from free text and the position split; stored."""
    return _silver(spark, data_dir, "trees")


def silver_health(spark, data_dir):
    """Health practitioners with a usable position, tagged with their district; stored."""
    return _silver(spark, data_dir, "health", drop_geometry=True)


def silver_cycle_lanes(spark, data_dir):
    """Cycle-lane segments, once per district their line touches; stored."""
    return _silver(spark, data_dir, "cycle_lanes", drop_geometry=True)


def silver_noise(spark, data_dir):
    """Yearly road-noise levels, each the mean of the measuring stations; stored."""
    return _silver(spark, data_dir, "noise")


def silver_air_exposure(spark, data_dir):
    """Residents above the air-pollution reference values per year, one column per district; stored."""
    return _silver(spark, data_dir, "air_exposure")


# --- gold -----------------------------------------------------------------------------------
def gold_prices(spark, data_dir):
    """Per district: median price per m², sale lines, median area and the 2021-2024 change."""
    return _b(spark, data_dir).gold_prices


def gold_rents(spark, data_dir):
    """Per district: median reference and maximum rents over the latest rent year."""
    return _b(spark, data_dir).gold_rents


def gold_social_housing(spark, data_dir):
    """Per district: financed social dwellings and programme count."""
    return _b(spark, data_dir).gold_social_housing


def gold_income(spark, data_dir):
    """Per district: medians over census blocks of income, poverty rate and Gini index."""
    return _b(spark, data_dir).gold_income


def gold_housing_pressure(spark, data_dir):
    """Per district: price of 40 m² at the median price over the median income."""
    return _b(spark, data_dir).gold_housing_pressure


def gold_amenities(spark, data_dir):
    """Per district: shops, health and social facilities, schools, restaurants and monuments."""
    return _b(spark, data_dir).gold_amenities


def gold_green(spark, data_dir):
    """Per district: named green spaces, green area, trees and health practitioners."""
    return _b(spark, data_dir).gold_green


def gold_mobility(spark, data_dir):
    """Per district: transit stations, bike-share stations and capacity, cycle-lane segments."""
    return _b(spark, data_dir).gold_mobility


def gold_zones(spark, data_dir):
    """Full district build: silver tables first, then the scored table and its published forms."""
    from zonal.plans.publish import publish_gold_zones

    return publish_gold_zones(spark, data_dir)


def gold_blocks(spark, data_dir):
    """Per census block price statistics of the positioned sales inside it; published with polygons."""
    from zonal.plans.publish import publish_gold_blocks

    return publish_gold_blocks(spark, data_dir)


def score_attractiveness(spark, data_dir):
    """Attractiveness score 0-100 per district from shops, restaurants, schools, health and monuments."""
    return gold_plans.score_table(_b(spark, data_dir).gold_amenities, "score_iau")


def score_green_living(spark, data_dir):
    """Green-living score 0-100 per district from green area, trees and practitioners."""
    return gold_plans.score_table(_b(spark, data_dir).gold_green, "score_iqv")


def score_mobility(spark, data_dir):
    """Mobility score 0-100 per district from transit stations, bike capacity and cycle lanes."""
    return gold_plans.score_table(_b(spark, data_dir).gold_mobility, "score_imm")


def score_tranquillity(spark, data_dir):
    """Tranquillity score 0-100 per district from inverted poverty rate and median income."""
    b = _b(spark, data_dir)
    income = b.zones.select("arrondissement").join(b.gold_income, "arrondissement", "left")
    return gold_plans.score_table(income, "score_ist")


# --- district views -------------------------------------------------------------------------
def zone_summary(spark, data_dir):
    """Headline indicators of every district in district order."""
    return analysis.zone_summary(_b(spark, data_dir).gold_zones)


def zone_detail(spark, data_dir, zone: int = 15):
    """Every indicator of one district."""
    return analysis.zone_detail(_b(spark, data_dir).gold_zones, zone)


def zone_indicators(spark, data_dir):
    """The four scores of every district with the counts and areas they are built from."""
    return analysis.zone_indicators(_b(spark, data_dir).gold_zones)


def zone_choropleth(spark, data_dir, indicator: str = "score_iau"):
    """District map features carrying one allowed indicator."""
    b = _b(spark, data_dir)
    return analysis.zone_choropleth(b.zones, b.gold_zones, indicator)


def compare_zones(spark, data_dir, a: int = 19, b: int = 6):
    """Two districts side by side with the difference on every compared metric."""
    return analysis.compare_zones(_b(spark, data_dir).gold_zones, a, b)


def compare_winners(spark, data_dir, a: int = 19, b: int = 6):
    """Which of two districts wins on each judged metric."""
    return analysis.compare_winners(_b(spark, data_dir).gold_zones, a, b)


def indicator_ranges(spark, data_dir):
    """Non-null minimum and maximum of each map indicator, for legends."""
    return analysis.indicator_ranges(_b(spark, data_dir).gold_zones)


def zone_classes(spark, data_dir, indicator: str = "prix_m2_median"):
    """Equal-interval colour class 0-6 of every district for one indicator."""
    return analysis.zone_classes(_b(spark, data_dir).gold_zones, indicator)


def top_zones_by_score(spark, data_dir):
    """The five best districts on each of three scores."""
    return analysis.top_zones_by_score(_b(spark, data_dir).gold_zones)


def zone_profiles(spark, data_dir):
    """One nested profile document per district in six rounded sections."""
    return analysis.zone_profiles(_b(spark, data_dir).gold_zones)


# --- sales and rents ------------------------------------------------------------------------
def price_stats(spark, data_dir, zone=None, year=None, kind=None):
    """Mean and median price per m² and sales by district, year and property type."""
    return analysis.price_stats(_b(spark, data_dir).sales, zone, year, kind)


def price_evolution(spark, data_dir, zone=None):
    """Median price per m² and sales by year and district."""
    return analysis.price_evolution(_b(spark, data_dir).sales, zone)


def price_trend(spark, data_dir, zone=None):
    """Yearly sale-weighted mean of the yearly district medians."""
    return analysis.price_trend(analysis.price_evolution(_b(spark, data_dir).sales), zone)


def price_year_detail(spark, data_dir, zone: int = 11, year: int = 2023):
    """Price per m² of a district in one year, flats first, with the year's sales."""
    stats = analysis.price_stats(_b(spark, data_dir).sales, zone, year)
    return analysis.price_year_detail(stats, zone, year)


def price_median_by_zone(spark, data_dir):
    """Median price per m² of each district over all years."""
    return analysis.price_median_by_zone(_b(spark, data_dir).sales)


def price_median_by_zone_approx(spark, data_dir):
    """Approximate median price per m² per district from a bounded-memory sketch."""
    return analysis.price_median_by_zone_approx(_b(spark, data_dir).sales)


def price_mean_by_year(spark, data_dir, zone: int = 11):
    """Sales and mean price per m² per year for one district."""
    return analysis.price_mean_by_year(_b(spark, data_dir).sales, zone)


def sales_summary(spark, data_dir):
    """Line count, distinct sales, year span, districts and overall median price of the cleaned sales."""
    return analysis.sales_summary(_b(spark, data_dir).sales)


def sale_type_counts(spark, data_dir):
    """Frequency of property types among the city's raw sale lines."""
    return analysis.sale_type_counts(RawTables(spark, data_dir).mutations)


def rent_stats(spark, data_dir, zone=None, year=None, type_location=None):
    """Mean reference, maximum and minimum rents by district, year, letting type, rooms and era."""
    return analysis.rent_stats(_b(spark, data_dir).rents, zone, year, type_location)


def rent_trend(spark, data_dir, zone: int = 11, agg: str = "mean"):
    """Yearly reference rent of a district, combining its rent-group means."""
    return analysis.rent_trend(analysis.rent_stats(_b(spark, data_dir).rents, zone), agg)


def rent_year_detail(spark, data_dir, zone: int = 11, year: int = 2024):
    """Reference rent of a district in one year, as the mean of its rent-group means."""
    stats = analysis.rent_stats(_b(spark, data_dir).rents, zone, year)
    return analysis.rent_year_detail(stats, zone, year)


def rents_summary(spark, data_dir):
    """Median reference rent per district over all years, with the years covered."""
    return analysis.rents_summary(_b(spark, data_dir).rents)


# --- layers ---------------------------------------------------------------------------------
def facility_domain_counts(spark, data_dir):
    """Frequency of facility domains among the city's facilities."""
    return analysis.facility_domain_counts(RawTables(spark, data_dir).facilities)


def transit_mode_counts(spark, data_dir):
    """Transit stations inside the districts per transport mode."""
    return analysis.transit_mode_counts(_b(spark, data_dir).transit_stations)


def restaurant_type_counts(spark, data_dir):
    """The eight most frequent kinds of restaurant and bar inside the districts."""
    return analysis.restaurant_type_counts(_b(spark, data_dir).restaurants)


def restaurant_quarters(spark, data_dir):
    """Areas where restaurants and bars lie close together, whatever district they are in."""
    from zonal.plans.quarters import restaurant_quarters as quarters

    return quarters(_b(spark, data_dir).restaurants)


def practitioner_profession_counts(spark, data_dir):
    """The ten most frequent professions among the city's practitioners."""
    return analysis.practitioner_profession_counts(RawTables(spark, data_dir).practitioners)


def top_social_housing_districts(spark, data_dir):
    """The ten district values with the most financed dwellings, with period and total."""
    return analysis.top_social_housing_districts(_b(spark, data_dir).social_housing)


def top_green_area_districts(spark, data_dir):
    """The five districts with the largest green area, and the city's total in hectares."""
    return analysis.top_green_area_districts(_b(spark, data_dir).green_spaces)


def top_districts_per_layer(spark, data_dir):
    """For each located layer, the five districts holding the most rows."""
    b = _b(spark, data_dir)
    return analysis.top_districts_per_layer(
        {"monuments": b.monuments, "trees": b.trees, "practitioners": b.health, "cycle_lanes": b.cycle_lanes}
    )


# --- blocks ---------------------------------------------------------------------------------
def block_features(spark, data_dir, zone: int | None = 15):
    """Census-block map features, optionally of one district."""
    return analysis.block_features(_b(spark, data_dir).blocks, zone)


def block_choropleth(spark, data_dir):
    """Map features of the blocks that have a median sale price."""
    b = _b(spark, data_dir)
    return analysis.block_choropleth(b.gold_blocks, b.blocks)


def block_price_hotspots(spark, data_dir):
    """Groups of neighbouring census blocks that are dearer or cheaper than chance would explain."""
    from zonal.plans.hotspots import block_price_hotspots as hotspots

    b = _b(spark, data_dir)
    return hotspots(b.gold_blocks, b.blocks)


def block_price_summary(spark, data_dir):
    """Blocks loaded, blocks with sales and the median of block medians."""
    return analysis.block_price_summary(_b(spark, data_dir).gold_blocks)


# --- quality and metadata -------------------------------------------------------------------
def sales_cleaning_funnel(spark, data_dir):
    """Raw sale lines surviving each cumulative cleaning filter."""
    from zonal.plans.quality import sales_cleaning_funnel as funnel

    return funnel(RawTables(spark, data_dir).mutations)


STAT_TABLES = (
    "mutations", "districts", "blocks", "rent_refs", "income_blocks", "social_programs", "crime_rates",
    "facilities", "trees", "practitioners", "opendata_records", "feed_polls",
)


def table_stats(spark, data_dir):
    """Rows, columns and stored bytes of every input table, largest first."""
    from zonal.plans.quality import table_stats as stats

    return stats(spark, data_dir, STAT_TABLES)


def data_catalog(spark, data_dir):
    """One catalogue record per data source with its computed row count."""
    from zonal.plans.quality import data_catalog as catalog

    return catalog(spark, data_dir)


# --- exports --------------------------------------------------------------------------------
def zone_geojson_export(spark, data_dir):
    """One GeoJSON Feature per district with every indicator; also written to a file."""
    from zonal.plans.publish import zone_geojson_export as export

    return export(spark, data_dir)


def map_layers_export(spark, data_dir):
    """Every map layer as one GeoJSON document, and what each document holds."""
    from zonal.plans.map_layers import map_layers_export as export

    return export(spark, data_dir)


def rejected_rows(spark, data_dir):
    """Raw rows that cleaning drops, stored with the reason, and the share lost per source."""
    from zonal.plans.rejections import rejected_rows as rejected

    return rejected(spark, data_dir)


def serving_export(spark, data_dir):
    """Replace the serving store's tables with the current build; returns their row counts."""
    from zonal.plans.publish import serving_export as export

    return export(spark, data_dir)


def full_refresh(spark, data_dir):
    """Rebuild everything from the raw tables: silver, gold, scores and exports; returns row counts."""
    from zonal.plans.publish import full_refresh as refresh

    return refresh(spark, data_dir)


# --- live feeds -----------------------------------------------------------------------------
def _history(spark, data_dir, feed: str):
    from zonal.plans.publish import output_dir
    from zonal.streaming.history import run_history

    root = output_dir(spark, data_dir)
    return run_history(
        spark, f"{data_dir}/feed_polls.parquet", feed, f"{root}/history/{feed}", f"{root}/checkpoints/{feed}_history")


def station_history_stream(spark, data_dir):
    """Station polls read as a stream into an append-only history, one row per poll."""
    return _history(spark, data_dir, "stations")


def counter_history_stream(spark, data_dir):
    """Counter polls read as a stream into an append-only history, one row per poll."""
    return _history(spark, data_dir, "counters")


def air_history_stream(spark, data_dir):
    """Air-quality polls read as a stream into an append-only history of raw records."""
    return _history(spark, data_dir, "air")


def _histories(spark, data_dir):
    from zonal.streaming.history import FEEDS

    return {feed: _history(spark, data_dir, feed) for feed in FEEDS}


def history_audit(spark, data_dir):
    """Per feed: documents, first and last poll and latest totals of the histories, plus a total."""
    from zonal.streaming.history import history_audit as audit

    return audit(_histories(spark, data_dir))


def history_latest(spark, data_dir):
    """Newest history documents per feed; also written as a JSON proof file."""
    from zonal.plans.publish import output_dir
    from zonal.streaming.history import history_latest as latest

    result = latest(_histories(spark, data_dir))
    path = f"{output_dir(spark, data_dir)}/history/latest_proof"
    result.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(result.schema).json(path)


def live_stations(spark, data_dir):
    """Records of the newest station poll as rows."""
    from zonal.streaming.feeds import live_stations as live

    return live(RawTables(spark, data_dir).feed_polls)


def live_counters(spark, data_dir):
    """Records of the newest counter poll as rows."""
    from zonal.streaming.feeds import live_counters as live

    return live(RawTables(spark, data_dir).feed_polls)


def live_air(spark, data_dir):
    """Records of the newest air-quality poll, unchanged."""
    from zonal.streaming.feeds import live_air as live

    return live(RawTables(spark, data_dir).feed_polls)


def station_zone_snapshot(spark, data_dir):
    """Bikes and docks per district at the newest station poll, stations located by position."""
    from pyspark.sql import functions as F

    from zonal.streaming.feeds import live_stations as live

    stations = live(RawTables(spark, data_dir).feed_polls).drop("arrondissement")
    located = _b(spark, data_dir).district_grid.locate_points(stations, "longitude", "latitude", "arrondissement",
                                                              how="inner")
    return located.groupBy("arrondissement").agg(
        F.count(F.lit(1)).alias("nb_stations"),
        F.coalesce(F.sum("velos_dispo"), F.lit(0)).cast("long").alias("velos_dispo"),
        F.coalesce(F.sum("places_dispo"), F.lit(0)).cast("long").alias("places_dispo"),
        F.coalesce(F.sum("capacite"), F.lit(0)).cast("long").alias("capacite"),
    )


def poll_validation(spark, data_dir):
    """Landed polls that yield no usable record, with the reason and copy count."""
    from zonal.streaming.feeds import poll_validation as validate

    return validate(RawTables(spark, data_dir).feed_polls)


def price_by_rooms(spark, data_dir):
    """Median price per m² and sales by district and number of main rooms."""
    return analysis.price_by_rooms(_b(spark, data_dir).sales)


def station_daily_availability(spark, data_dir):
    """Mean bikes and docks available per district and day, from all station polls."""
    from zonal.streaming.feeds import station_daily_availability as daily

    return daily(RawTables(spark, data_dir).feed_polls, _b(spark, data_dir).district_grid)


def block_price_to_income(spark, data_dir):
    """Block-level housing pressure: median price of 40 m² over the block's median income."""
    b = _b(spark, data_dir)
    return analysis.block_price_to_income(b.gold_blocks, b.income)


def rent_to_income(spark, data_dir):
    """Yearly rent of a 40 m² flat as a share of the district's median income."""
    b = _b(spark, data_dir)
    return analysis.rent_to_income(b.rents, b.gold_income)


def price_to_rent(spark, data_dir):
    """Years of rent that buy a flat, per district and year."""
    b = _b(spark, data_dir)
    return analysis.price_to_rent(b.sales, b.rents)


def social_housing_share(spark, data_dir):
    """Financed social dwellings per district, per km² and per thousand sale lines."""
    b = _b(spark, data_dir)
    return analysis.social_housing_share(b.zones, b.social_housing, b.sales)


# --- living conditions ----------------------------------------------------------------------
def green_area_per_resident(spark, data_dir):
    """Green area and trees per resident of each district."""
    return environment.green_area_per_resident(_b(spark, data_dir).gold_green, RawTables(spark, data_dir).population)


def green_area_inside(spark, data_dir):
    """Green area that lies in each district, parks on a border being divided between the districts."""
    b = _b(spark, data_dir)
    return green.green_area_inside(b.raw.layer("green_spaces"), b.zones, b.district_grid)


def cycle_routes(spark, data_dir):
    """Shortest route between any two districts along the city's cycle lanes."""
    from zonal.plans.cycling import cycle_routes as routes

    b = _b(spark, data_dir)
    return routes(b.raw.layer("cycle_lanes"), b.zones)


def health_access(spark, data_dir):
    """Health practitioners within reach per 1,000 residents, by census block and profession."""
    from zonal.plans.health import health_access as access

    b = _b(spark, data_dir)
    return access(b.health, b.raw.blocks, b.raw.population)


def no2_exposed_share(spark, data_dir):
    """Residents above the NO2 reference value per year and district, in numbers and percent."""
    raw = RawTables(spark, data_dir)
    return environment.no2_exposed_share(raw.air_exposure, raw.population)


def nuisance_trends(spark, data_dir):
    """Yearly road noise, air-pollution exposure and crime rates, each against its first year."""
    raw = RawTables(spark, data_dir)
    return environment.nuisance_trends(raw.noise_levels, raw.air_exposure, _b(spark, data_dir).crime)


# --- whole sales ----------------------------------------------------------------------------
def whole_sale_prices(spark, data_dir):
    """Price per m² of whole sales, all lots of a sale taken together."""
    return whole_sales.whole_sale_prices(RawTables(spark, data_dir).mutations)


def sale_price_estimate(spark, data_dir):
    """Estimated price per m² of every sale of the last year, learned from earlier years."""
    return whole_sales.sale_price_estimate(whole_sale_prices(spark, data_dir))


def home_price_index(spark, data_dir):
    """Yearly price index from homes sold more than once."""
    return whole_sales.home_price_index(whole_sales.whole_sales(RawTables(spark, data_dir).mutations))


def price_medians_by_span(spark, data_dir):
    """Median price per m² of each district for any span of months, from stored monthly summaries."""
    from zonal.plans import price_spans
    from zonal.plans.publish import output_dir
    from zonal.sources.sinks import write_parquet

    path = f"{output_dir(spark, data_dir)}/gold/monthly_prices"
    write_parquet(price_spans.monthly_prices(_b(spark, data_dir).sales), path)
    return price_spans.price_medians_by_span(spark.read.parquet(path))


def social_housing_street_prices(spark, data_dir):
    """What homes cost on the streets where social housing is financed."""
    from zonal.plans.streets import social_housing_street_prices as street_prices

    b = _b(spark, data_dir)
    return street_prices(b.raw.social_programs, b.sales)


def price_by_station_distance(spark, data_dir):
    """Median price per m² by distance to the nearest transit station."""
    stations = point_coordinates(RawTables(spark, data_dir).layer("transit_stations"))
    return analysis.price_by_station_distance(_b(spark, data_dir).sales, stations)


def source_periods(spark, data_dir):
    """Public page, update frequency and years covered of every dated source."""
    from zonal.plans.quality import source_periods as periods

    return periods(spark, data_dir)


def _readings(spark, data_dir, readings_of) -> DataFrame:
    """Table of the feeds' readings, brought up to date with the landed polls."""
    from zonal.plans.publish import output_dir
    from zonal.streaming.traffic import run_readings

    root, name = output_dir(spark, data_dir), readings_of.__name__
    return run_readings(
        spark, f"{data_dir}/feed_polls.parquet", f"{root}/history/{name}", f"{root}/checkpoints/{name}", readings_of)


def counter_hourly_traffic(spark, data_dir):
    """Bicycles per counter and hour from overlapping polls read as a stream, the newest reading winning."""
    from zonal.streaming.feeds import counter_readings
    from zonal.streaming.traffic import hourly_traffic

    return hourly_traffic(_readings(spark, data_dir, counter_readings))


def station_outages(spark, data_dir):
    """When each bike-share station stood empty or full, from station polls read as a stream."""
    from zonal.streaming import outages

    return outages.station_outages(_readings(spark, data_dir, outages.station_readings))


def unusual_traffic_hours(spark, data_dir):
    """Hours in which a bicycle counter saw far more or fewer riders than is normal for that weekday and hour."""
    from zonal.streaming.traffic import unusual_hours

    return unusual_hours(counter_hourly_traffic(spark, data_dir))


def bikes_and_traffic(spark, data_dir):
    """Each bike-share reading next to the latest earlier count of the nearest bicycle counter."""
    from zonal.streaming import feeds, outages, traffic

    stations = _readings(spark, data_dir, outages.station_readings)
    counters = feeds.counter_positions(RawTables(spark, data_dir).feed_polls)
    return traffic.bikes_and_traffic(stations, counters, counter_hourly_traffic(spark, data_dir))
