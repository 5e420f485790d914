"""Graph views of the marketplace: seller communities and buyer identities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import collapse_spaces, normalized_prefix, strip_accents
from marketlens.operators.components import connected_components
from marketlens.operators.joins import busy_lookup
from marketlens.session import materialize
from marketlens.sources.tables import MarketTables


def seller_buyer_components(t: MarketTables) -> DataFrame:
    """Sellers grouped into communities linked through shared buyers (persons).

    Sellers are the nodes and persons the groups, so each component is labelled
    with its smallest seller_id. Returns seller_id, component_id and the number
    of sellers and persons in the component.
    """
    items = t.order_items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id")
    orders = t.orders.select("order_id", "customer_id")
    people = t.customers.select("customer_id", "customer_unique_id")
    links = items.join(orders, "order_id").join(people, "customer_id").select("seller_id", "customer_unique_id")
    links = links.distinct()
    labels = connected_components(links, "seller_id", "customer_unique_id")
    sizes_sellers = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("component_sellers"))
    persons = (
        links.join(labels, "seller_id")
        .select("label", "customer_unique_id")
        .distinct()
        .groupBy("label")
        .agg(F.count(F.lit(1)).cast("bigint").alias("component_persons"))
    )
    sizes = materialize(sizes_sellers.join(persons, "label"), "component_sizes")
    return busy_lookup(materialize(labels, "seller_labels"), sizes, "label", "component_sellers").select(
        "seller_id", F.col("label").alias("component_id"), "component_sellers", "component_persons"
    )


def normalized_city(city):
    """City text trimmed, inner white space collapsed, lower-cased and accent-free."""
    return strip_accents(F.lower(collapse_spaces(city)))


def customer_identity_resolution(t: MarketTables) -> DataFrame:
    """Buyer records resolved into identities linked by person id or normalised postcode and city.

    Returns customer_id, identity_id (smallest customer_id of the identity) and
    identity_size (records in it). Persons are linked, not
    records: each person's distinct addresses are few, however often they buy.
    """
    person = F.coalesce(
        F.concat(F.lit("p:"), F.col("customer_unique_id").cast("string")), F.concat(F.lit("c:"), F.col("customer_id").cast("string"))
    )
    records = t.customers.select("customer_id", person.alias("person"), "customer_zip_code_prefix", "customer_city")
    places = records.select("person", "customer_zip_code_prefix", "customer_city").dropna().distinct()
    address = F.concat(
        normalized_prefix(F.col("customer_zip_code_prefix")), F.lit("|"), normalized_city(F.col("customer_city"))
    )
    labels = connected_components(places.select("person", address.alias("address")), "person", "address")
    labelled = materialize(
        records.select("customer_id", "person")
        .join(materialize(labels, "person_labels"), "person", "left")
        .select("customer_id", F.coalesce("label", "person").alias("label")),
        "labelled_buyers",
    )
    identities = labelled.groupBy("label").agg(
        F.min("customer_id").alias("identity_id"), F.count(F.lit(1)).cast("bigint").alias("identity_size")
    )
    # one identity can hold most records
    return busy_lookup(labelled, materialize(identities, "buyer_identities"), "label", "identity_size").select(
        "customer_id", "identity_id", "identity_size"
    )
