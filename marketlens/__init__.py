"""Marketplace analytics on Spark.

Seller scorecards, Pareto (ABC) product classes, monthly cohort retention,
delivery corridors, data-quality profiles, an input validation gate and the
report run that ties them together, all written as DataFrame transformations
so Catalyst plans them and the work spreads over a cluster.
"""

from marketlens.sources.tables import MarketTables, load_tables

__all__ = ["MarketTables", "load_tables"]
