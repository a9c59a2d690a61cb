"""flatvault: a Spark warehouse for recurring listing snapshots.

Rental offers land as full snapshots; they are loaded into a Data Vault hub
(one row per offer key) and satellite (one row per offer version). A daily
car-price file is kept as a type-2 history in roubles. Coordinates come from
stored geocoder replies and manual corrections, and a serving table answers
filtered searches, price summaries and map aggregations. Every job is a
DataFrame plan, so Catalyst and adaptive execution pick the physical strategy.
"""

__all__ = ["schema"]
