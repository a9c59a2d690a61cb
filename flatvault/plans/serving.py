"""Serving-side jobs: geocoding, corrections, regions, the offer mart, search and map views.

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatvault.functions import text
from flatvault.functions.geo import distance_km, mercator_pixels
from flatvault.functions.prices import comparable_price as comparable_price_expr
from flatvault.functions.prices import display_price as display_price_expr
from flatvault.functions.regions import with_region
from flatvault.operators import coordinates as co
from flatvault.operators import history, offers, search
from flatvault.operators.history import RK
from flatvault.session import run_dir
from flatvault.sources.tables import read_table

MART_COLUMNS = [
    RK, "valid_from", "hashdiff_key", "id_offer", "amount_rooms", "address", "square", "price",
    "description", "link_to_offer", "latitude", "longitude",
]

# The standard search: the region listed fifth, 20 000 to 40 000 roubles, one or two rooms.
SEARCH_REGION_PRIORITY = 5
SEARCH_MIN, SEARCH_MAX = "20000", "40000"
SEARCH_ROOMS = ["1", "2"]


def _t(spark, d, name):
    return read_table(spark, d, name)


# Satellite columns the serving side reads; the rest of the payload is never scanned.
SERVING_COLUMNS = ["id_offer", "amount_rooms", "address", "square", "price", "description", "link_to_offer"]


def _live(spark, d) -> DataFrame:
    return history.live_rows(_t(spark, d, "offer_versions"), columns=SERVING_COLUMNS)


def _with_region(spark: SparkSession, d: str, df: DataFrame) -> DataFrame:
    return with_region(df, _t(spark, d, "area_regions"), _t(spark, d, "city_aliases"))


# --- prices -------------------------------------------------------------------------------------

def display_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shown price of every distinct landed price text. Reads offer_snapshots."""
    p = _t(spark, tables_dir, "offer_snapshots").select("price").distinct()
    return p.select("price", display_price_expr(F.col("price")).alias("value"))


def comparable_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter price of every distinct landed price text. Reads offer_snapshots."""
    p = _t(spark, tables_dir, "offer_snapshots").select("price").distinct()
    return p.select("price", comparable_price_expr(F.col("price")).alias("value"))


# --- geocoding and corrections ------------------------------------------------------------------

def geocode_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request text of each distinct landed address. Reads offer_snapshots."""
    a = _t(spark, tables_dir, "offer_snapshots").select("address").where(F.col("address").isNotNull()).distinct()
    return co.with_request(a)


def geocodes_from_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates parsed from every stored geocoder reply. Reads geocoder_replies."""
    return co.parsed_replies(_t(spark, tables_dir, "geocoder_replies"))


def address_geocodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pair per request text from its latest successful reply. Reads geocoder_replies."""
    return co.geocode_lookup(_t(spark, tables_dir, "geocoder_replies"))


def fill_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live offers with the geocode pair of their request text. Reads offer_versions, geocoder_replies."""
    g = co.geocoded(_live(spark, tables_dir), address_geocodes(spark, tables_dir))
    return g.select(RK, "request", F.col("geo_lat").alias("latitude"), F.col("geo_lon").alias("longitude"))


def valid_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each manual correction, accepted or with the reason of rejection. Reads coordinate_fixes."""
    return co.correction_checks(_t(spark, tables_dir, "coordinate_fixes")).select("seq", "accepted", "reason")


def apply_coordinate_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live offers matched by a correction, with the greatest-seq correction's pair. Reads offer_versions, coordinate_fixes."""
    fixed = co.latest_correction(_live(spark, tables_dir), _t(spark, tables_dir, "coordinate_fixes"))
    return fixed.where(F.col("fix_seq").isNotNull()).select(
        RK, F.col("fix_seq").alias("seq"), F.col("fix_lat").alias("latitude"), F.col("fix_lon").alias("longitude")
    )


def correction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live offers each accepted correction matches, zero included. Reads offer_versions, coordinate_fixes."""
    fixes = _t(spark, tables_dir, "coordinate_fixes")
    live = _live(spark, tables_dir).select(RK, "address")
    hits = co.address_matches(live, fixes).join(live, "address").groupBy("seq").agg(F.count(F.lit(1)).alias("matched"))
    return (
        co.accepted_corrections(fixes)
        .join(hits, "seq", "left")
        .select("seq", "address", F.coalesce(F.col("matched"), F.lit(0)).cast("bigint").alias("matched"))
    )


# --- the serving table --------------------------------------------------------------------------

def mart_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current live satellite rows, before coordinates and before rejecting unusable rows."""
    return _live(spark, tables_dir)


def shown_rows(live: DataFrame) -> DataFrame:
    """Live rows that the search can show: those with an address and a price."""
    return live.where(F.col("address").isNotNull() & F.col("price").isNotNull())


def mart_rows(spark: SparkSession, tables_dir: str, live: DataFrame) -> DataFrame:
    """Serving rows of ``live`` satellite rows, with coordinates from corrections or geocodes."""
    fixes = _t(spark, tables_dir, "coordinate_fixes")
    return co.located(shown_rows(live), address_geocodes(spark, tables_dir), fixes).select(*MART_COLUMNS)


def offer_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live rows with key, address and price, with coordinates from corrections or geocodes."""
    return mart_rows(spark, tables_dir, mart_candidates(spark, tables_dir))


def build_offer_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving table of live offers. Reads offer_versions, geocoder_replies, coordinate_fixes."""
    return offer_mart(spark, tables_dir)


def publish_offer_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the serving table and its rejects to a new folder; return the written serving table."""
    root = run_dir(spark, "offer-mart")
    offer_mart(spark, tables_dir).write.parquet(f"{root}/mart")
    mart_rejects(spark, tables_dir).write.parquet(f"{root}/rejects")
    return spark.read.parquet(f"{root}/mart")


def mart_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live rows the search cannot show, with the first missing field (key, address or price)."""
    cur = history.current_rows(_t(spark, tables_dir, "offer_versions"), key=RK)
    nullkey = _t(spark, tables_dir, "offer_versions").where(F.col(RK).isNull()).withColumn("reason", F.lit(RK))
    live = cur.where(F.col("delete_flg") == 0)
    bad = live.where(F.col("address").isNull() | F.col("price").isNull()).withColumn(
        "reason", F.when(F.col("address").isNull(), "address").otherwise("price")
    )
    return nullkey.unionByName(bad)


def unlocated_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart rows flagged located (both coordinates) or not."""
    m = offer_mart(spark, tables_dir)
    return m.select(RK, "address", (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("located"))


def geocode_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart rows still lacking a coordinate, and all mart rows."""
    m = offer_mart(spark, tables_dir)
    return m.agg(
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("backlog"),
        F.count(F.lit(1)).alias("live"),
    )


def publish_bulk_geocode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill coordinates of the serving table from stored geocodes, save it, and return it.

    Before geocoding, only corrections have placed offers. ``outcome`` says what became
    of each row: ``kept`` (both coordinates were there), ``skipped`` (no address to ask
    for), ``filled`` or ``failed``. Reads offer_versions, geocoder_replies, coordinate_fixes.
    """
    fixed = co.latest_correction(shown_rows(mart_candidates(spark, tables_dir)), _t(spark, tables_dir, "coordinate_fixes"))
    before = fixed.withColumnsRenamed({"fix_lat": "latitude", "fix_lon": "longitude"}).select(*MART_COLUMNS)
    path = f"{run_dir(spark, 'bulk-geocode')}/mart"
    geocode_missing(before, address_geocodes(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def geocode_missing(mart: DataFrame, lookup: DataFrame) -> DataFrame:
    """``mart`` with both coordinates taken from ``lookup`` where either is missing, and the ``outcome`` of each row."""
    has_pair = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    outcome = (
        F.when(has_pair, "kept").when(F.col("request").isNull(), "skipped")
        .when(F.col("geo_lat").isNotNull(), "filled").otherwise("failed")
    )
    place = {c: F.when(has_pair, F.col(c)).otherwise(F.col(g)) for c, g in (("latitude", "geo_lat"), ("longitude", "geo_lon"))}
    return co.geocoded(mart, lookup).withColumn("outcome", outcome).withColumns(place).select(*MART_COLUMNS, "outcome")


def bulk_geocode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report of a bulk geocoding run: each offer it asked for, and the coordinates it saved."""
    asked = publish_bulk_geocode(spark, tables_dir).where(F.col("outcome").isin("filled", "failed"))
    ok = F.col("outcome") == "filled"
    pair = F.concat(text.plain_number(F.col("latitude")), F.lit(", "), text.plain_number(F.col("longitude")))
    return asked.select(
        RK, F.col("id_offer").alias("id"), "address", F.when(ok, pair).alias("coordinates"), F.when(ok, "success").otherwise("failed").alias("status")
    )


def coordinates_to_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses of shown offers that have no coordinates, or some that lie nearer to another region's centre.

    Reads offer_versions, geocoder_replies, coordinate_fixes, area_regions, city_aliases.
    """
    places = offer_mart(spark, tables_dir).groupBy("address").agg(
        F.count(F.lit(1)).alias("offers"), F.min("latitude").alias("latitude"), F.min("longitude").alias("longitude")
    )
    centre = F.struct("priority", "region", "lat", "lon")
    centres = _t(spark, tables_dir, "area_regions").agg(F.collect_list(centre)).scalar()
    away = lambda c: F.struct(distance_km(F.col("latitude"), F.col("longitude"), c["lat"], c["lon"]).alias("km"), c["priority"], c["region"].alias("region"))
    found = _with_region(spark, tables_dir, places).withColumn("_c", centres).withColumn("_away", F.transform("_c", away))
    found = found.withColumns({
        "_near": F.array_min("_away"), "_own": F.array_min(F.filter("_away", lambda a: a["region"] == F.col("region"))),
    })
    missing = F.col("latitude").isNull() | F.col("longitude").isNull()
    reason = F.when(missing, "missing").when(F.col("_near.km") < F.col("_own.km"), "elsewhere")
    known = lambda c: F.when(~missing, c)
    return found.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "address", "reason", "offers", "region", "latitude", "longitude",
        known(F.col("_near.region")).alias("nearest_region"), known(F.col("_own.km")).alias("km"),
    )


def publish_public_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the offers as visitors see them without registering: no contacts, and none left in the descriptions.

    Reads offer_versions, geocoder_replies, coordinate_fixes.
    """
    path = f"{run_dir(spark, 'public-preview')}/offers"
    offer_mart(spark, tables_dir).select(
        RK, "amount_rooms", "address", "square", display_price_expr(F.col("price")).alias("price"),
        text.without_phones(F.col("description")).alias("description"), "link_to_offer", "latitude", "longitude",
    ).write.parquet(path)
    return spark.read.parquet(path)


# --- regions ------------------------------------------------------------------------------------

def classify_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region of every distinct landed address. Reads offer_snapshots, area_regions, city_aliases."""
    a = _t(spark, tables_dir, "offer_snapshots").select("address").where(F.col("address").isNotNull()).distinct()
    return _with_region(spark, tables_dir, a).select("address", "region")


def region_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map centre and zoom of each live offer's region. Reads offer_versions, area_regions, city_aliases."""
    live = _with_region(spark, tables_dir, _live(spark, tables_dir)).select(RK, "region")
    regions = _t(spark, tables_dir, "area_regions").select("region", "lat", "lon", "zoom")
    return live.join(regions, "region", "left").select(RK, "region", "lat", "lon", "zoom")


def offers_in_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(region, live offer) for every region name the address contains, ignoring case. Reads offer_versions, area_regions."""
    names = _t(spark, tables_dir, "area_regions").agg(F.collect_list("region")).scalar()
    live = _live(spark, tables_dir).withColumn("_names", names)
    addr = F.lower(F.col("address"))
    hits = F.filter("_names", lambda r: addr.contains(F.lower(r)))
    return live.select(RK, "address", F.explode(hits).alias("region")).select("region", RK, "address")


def region_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live, priced and average shown price per region. Reads offer_versions, area_regions, city_aliases."""
    live = _with_region(spark, tables_dir, _live(spark, tables_dir)).select(
        "region",
        display_price_expr(F.col("price")).alias("v"),
        search.exact_price(F.col("price")).alias("x"),
    )
    priced = F.col("v") > 0
    return live.groupBy("region").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_if(priced).alias("priced"),
        F.round(F.avg(F.when(priced, F.col("x"))), 2).cast("double").alias("avg_price"),
        F.min(F.when(priced, F.col("v"))).alias("min_price"),
        F.max(F.when(priced, F.col("v"))).alias("max_price"),
    )


def _snapshot_rows_with_region(spark, tables_dir) -> DataFrame:
    rows = offers.snapshot_key_rows(_t(spark, tables_dir, "offer_snapshots"), columns=["address", "price"], counts=False)
    # Each distinct address is classified once, not once for every snapshot it is in.
    return rows.join(classify_region(spark, tables_dir), "address").withColumn("value", display_price_expr(F.col("price")))


def region_median_rent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of shown rent per region over (snapshot, key) rows. Reads offer_snapshots, area_regions, city_aliases."""
    rows = _snapshot_rows_with_region(spark, tables_dir).where(F.col("value") > 0)
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], 10_000)
    # Rows without a region are dropped by their count: a filter on the region would be pushed down to every landed row.
    return rows.groupBy("region").agg(F.count("region").alias("n"), q.alias("_q")).where("n > 0").select(
        "region", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")
    )


def live_offer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live offers and lower-median shown price per region after each snapshot. Reads offer_snapshots, area_regions, city_aliases.

    The exact lower median is found from a per-value histogram (combined map-side),
    so a region holding most offers never sorts its raw rows in one task.
    """
    rows = _snapshot_rows_with_region(spark, tables_dir)
    g = ["dataflow_id", "region"]
    hist = rows.groupBy(*g, "value").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*g)
    wc = w.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    h = hist.withColumn("n", F.sum("c").over(w)).withColumn("cum", F.sum("c").over(wc))
    pos = F.ceil(F.col("n") / F.lit(2))
    med = h.where((F.col("cum") >= pos) & (F.col("cum") - F.col("c") < pos))
    landed = offers.snapshots_of(_t(spark, tables_dir, "offer_snapshots"))
    return med.join(landed, "dataflow_id").select(
        "dataflow_id", "region", "dataflow_dttm", F.col("n").alias("live"), F.col("value").alias("median_value")
    )


# --- search -------------------------------------------------------------------------------------

def _search_region(spark: SparkSession, tables_dir: str) -> str | None:
    row = _t(spark, tables_dir, "area_regions").where(F.col("priority") == SEARCH_REGION_PRIORITY).select("region").first()
    return None if row is None else row["region"]


def _searched(spark, tables_dir) -> DataFrame:
    m = offer_mart(spark, tables_dir)
    return search.search(m, _search_region(spark, tables_dir), SEARCH_MIN, SEARCH_MAX, SEARCH_ROOMS)


def run_search(
    spark: SparkSession,
    tables_dir: str,
    region: str | None = None,
    min_price: str | None = None,
    max_price: str | None = None,
    rooms: list[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Any offer search: (cards, summary) for a region text, optional price bounds and room choices.

    Bounds arrive as text as a search form sends them; empty, non-numeric and
    numeric 0 bounds are ignored. Both results are lazy; nothing is written.
    """
    hits = search.search(offer_mart(spark, tables_dir), region, min_price, max_price, rooms or [])
    located = hits.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return search.cards(hits), search.summary(located, "price")


def search_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards of the standard search. Reads offer_versions, geocoder_replies, coordinate_fixes, area_regions."""
    return search.cards(_searched(spark, tables_dir))


def search_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and average shown price of the standard search's cards."""
    located = _searched(spark, tables_dir).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return search.summary(located, "price")


def offers_in_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live offers with comparable price of at least 15 000 (empty maximum ignored). Reads offer_versions."""
    f = search.price_filter(_live(spark, tables_dir), "15000", "")
    return f.select(RK, "price", comparable_price_expr(F.col("price")).alias("value"))


def offers_with_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live offers whose room text contains '1' or '3'. Reads offer_versions."""
    return search.rooms_filter(_live(spark, tables_dir), ["1", "3"]).select(RK, "amount_rooms")


# --- map and card texts -------------------------------------------------------------------------

CLUSTER_ZOOM = 9
CLUSTER_CELL_PX = 60  # twice the 30 px marker-cluster radius


def _points(spark, tables_dir) -> DataFrame:
    return offer_mart(spark, tables_dir).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def cluster_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located offers grouped into Web Mercator pixel cells at zoom 9."""
    x, y = mercator_pixels(F.col("latitude"), F.col("longitude"), CLUSTER_ZOOM)
    cells = _points(spark, tables_dir).select(
        F.floor(x / CLUSTER_CELL_PX).alias("cell_x"), F.floor(y / CLUSTER_CELL_PX).alias("cell_y"), "latitude", "longitude"
    )
    return cells.groupBy("cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("n"), F.avg("latitude").alias("avg_lat"), F.avg("longitude").alias("avg_lon")
    )


def bounding_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extent of located offers widened by a tenth of its span; no row without points."""
    b = _points(spark, tables_dir).agg(
        F.min("latitude").alias("s"), F.max("latitude").alias("n"), F.min("longitude").alias("w"),
        F.max("longitude").alias("e"), F.count(F.lit(1)).alias("points"),
    )
    dlat, dlon = F.col("n") - F.col("s"), F.col("e") - F.col("w")
    return b.where(F.col("points") > 0).select(
        (F.col("s") - 0.1 * dlat).alias("south"), (F.col("w") - 0.1 * dlon).alias("west"),
        (F.col("n") + 0.1 * dlat).alias("north"), (F.col("e") + 0.1 * dlon).alias("east"), "points",
    )


def card_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popup texts of each mart row with placeholders for missing values."""
    m = offer_mart(spark, tables_dir)
    digits = text.room_digits(F.col("amount_rooms"))
    return m.select(
        RK,
        F.when(digits == "", F.lit(text.PLACEHOLDER)).otherwise(digits).alias("rooms_text"),
        text.or_placeholder(F.col("square")).alias("area_text"),
        text.or_placeholder(F.col("address")).alias("address_text"),
        text.short_description(F.col("description")).alias("short_description"),
    )


def marker_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marker label per mart row, such as '2к | 25 тыс'."""
    m = offer_mart(spark, tables_dir)
    return m.select(RK, text.marker_label(F.col("amount_rooms"), search.exact_price(F.col("price"))).alias("label"))


def report_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price in grouped whole roubles and coordinates to six places per mart row."""
    m = offer_mart(spark, tables_dir)
    return m.select(
        RK,
        text.rouble_text(search.exact_price(F.col("price"))).alias("price_text"),
        text.coords_text(F.col("latitude"), F.col("longitude")).alias("coords_text"),
    )
