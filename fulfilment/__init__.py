"""Order-to-delivery analytics on Spark.

Loads sales order, delivery, material and stock extracts, deduplicates and
joins them into a delivery-item fact with material and warehouse dimensions,
and computes lead time, on-time-in-full (OTIF) and fill rate from one shared
set of rules.  Every step is a DataFrame transformation, so Catalyst plans
the joins, shuffles and pushdowns.
"""

__all__ = ["schemas", "session"]
