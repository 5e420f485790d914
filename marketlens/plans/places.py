"""Where buyers live: misspelt city names put right, and the sellers nearest to a postcode."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.text import normalized_prefix
from marketlens.plans.delivery import EARTH_RADIUS_KM, _distance_km, postcode_points
from marketlens.plans.graphs import normalized_city
from marketlens.session import materialize
from marketlens.sources.tables import MarketTables

MOST_EDITS = 2
CHARS_PER_EDIT = 4
#: Cell widths tried in turn, in earth radii: from 13 km to the whole globe.
CELLS = (0.002, 0.008, 0.032, 0.128, 0.512, 2.048)


def _without_one(text: Column) -> Column:
    """``text`` with each of its characters left out in turn."""
    return F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))),
    )


def _shortened(text: Column) -> Column:
    """``text`` with up to two characters left out. Texts within two edits of each other share one of these."""
    once = _without_one(text)
    return F.array_distinct(F.concat(F.array(text), once, F.flatten(F.transform(once, _without_one))))


def buyer_city_repair(t: MarketTables) -> DataFrame:
    """Each buyer state and city with the known city of that state that it most likely stands for.

    A misspelt name may differ from the known one by two edits (characters inserted, deleted or replaced), and needs four
    characters for each. The nearest name wins, then the first in order of characters. matched_city and edits are NULL
    without such a name. Buyers without state or city are left out. Only names that share a shortened form are compared.
    """
    places = t.customers.select(F.upper("customer_state").alias("state"), normalized_city(F.col("customer_city")).alias("city")).dropna()
    buyers = materialize(places.groupBy("state", "city").agg(F.count(F.lit(1)).alias("records")), "buyer_cities")
    readings = t.geolocation.select("geolocation_state", "geolocation_city").distinct()
    known = readings.select(F.upper("geolocation_state").alias("state"), normalized_city(F.col("geolocation_city")).alias("known"))
    known = materialize(known.dropna().distinct(), "known_cities")

    exact = buyers.join(known, (buyers.state == known.state) & (buyers.city == known.known), "left_semi")
    exact = exact.select("state", "city", F.col("city").alias("matched_city"), F.lit(0).alias("edits"))
    # shorter names can't be matched with an edit
    unknown = buyers.join(exact, ["state", "city"], "left_anti").where(F.length("city") >= CHARS_PER_EDIT)
    forms = known.where(F.length("known") >= CHARS_PER_EDIT - 1).select("state", "known", F.explode(_shortened(F.col("known"))).alias("form"))
    pairs = unknown.select("state", "city", F.explode(_shortened(F.col("city"))).alias("form")).join(forms, ["state", "form"])
    edits = F.levenshtein("city", "known")
    near = pairs.select("state", "city", "known").distinct().withColumn("edits", edits)
    near = near.where((F.col("edits") <= MOST_EDITS) & (F.col("edits") * CHARS_PER_EDIT <= F.length("city")))
    best = near.groupBy("state", "city").agg(F.min(F.struct("edits", "known")).alias("best"))
    matched = exact.unionByName(best.select("state", "city", F.col("best.known").alias("matched_city"), "best.edits"))
    return buyers.join(matched, ["state", "city"], "left").select(
        "state", "city", "records", "matched_city", F.col("edits").cast("bigint").alias("edits")
    )


def _cell(lat: str, lng: str, width: float) -> list[Column]:
    """The cell of a point on the unit sphere: in space, so neither the poles nor the date line are special."""
    lat, lng = F.radians(lat), F.radians(lng)
    return [F.floor(c / width) for c in (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))]


def nearest_sellers(t: MarketTables, k: int = 5) -> DataFrame:
    """The ``k`` sellers nearest to each buyer postcode, in any state.

    A postcode lies at the median of its readings; postcodes without one are left out. Every postcode is first compared
    with the sellers in its own and the neighbouring cells of a fine grid. If fewer than ``k`` lie within one cell's width, a
    nearer one may have been missed, so the postcode goes on to a coarser grid. Equal distances go to the smaller seller_id.
    """
    points = materialize(postcode_points(t), "postcode_points")
    codes = t.customers.select(normalized_prefix(F.col("customer_zip_code_prefix")).alias("prefix")).distinct()
    buyers = codes.join(points, "prefix").withColumnsRenamed({"prefix": "postcode", "lat": "buyer_lat", "lng": "buyer_lng"})
    # no other seller of a postcode can be among the nearest
    first = F.row_number().over(Window.partitionBy("prefix").orderBy("seller_id"))
    sellers = t.sellers.select("seller_id", normalized_prefix(F.col("seller_zip_code_prefix")).alias("prefix")).distinct()
    sellers = materialize(sellers.withColumn("first", first).where(F.col("first") <= k).join(points, "prefix").drop("prefix", "first"), "placed_sellers")

    nearest = Window.partitionBy("postcode").orderBy("distance_km", "seller_id")
    km = _distance_km(F.col("buyer_lat"), F.col("buyer_lng"), F.col("lat"), F.col("lng"))
    left, found = materialize(buyers, "buyer_postcodes"), []
    for width in CELLS:
        cells = left
        for axis, place in zip("xyz", _cell("buyer_lat", "buyer_lng", width), strict=True):
            cells = cells.withColumn(axis, F.explode(F.sequence(place - 1, place + 1)))
        placed = sellers.select("*", *(c.alias(axis) for axis, c in zip("xyz", _cell("lat", "lng", width), strict=True)))
        near = cells.join(placed, ["x", "y", "z"]).select("postcode", "seller_id", km.alias("distance_km"))
        last = width == CELLS[-1]
        if not last:
            near = near.where(F.col("distance_km") < width * EARTH_RADIUS_KM * 0.999)
        ranked = near.withColumn("proximity_rank", F.row_number().over(nearest)).where(F.col("proximity_rank") <= k)
        ranked = materialize(ranked, "near_sellers")
        if last:
            found.append(ranked)
            break
        full = ranked.where(F.col("proximity_rank") == k).select("postcode")
        found.append(ranked.join(full, "postcode", "left_semi"))
        left = materialize(left.join(full, "postcode", "left_anti"), "buyer_postcodes")
        if left.isEmpty():
            break
    return reduce(DataFrame.unionByName, found).select("postcode", F.col("proximity_rank").cast("bigint").alias("proximity_rank"), "seller_id", "distance_km")
