"""The delivery KPI rules, each defined once as a ``Column`` expression.

Lead time, on-time, in-full, OTIF and delivery status are used by the gold
fact, the KPIs and the streaming jobs alike, so they live here and nowhere
else.  All are built-in expressions: they stay inside whole-stage codegen and
do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIVERED = "delivered"
IN_TRANSIT = "in_transit"
UNKNOWN = "unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lead_time_days(ordered: Column | str, actual: Column | str) -> Column:
    """Calendar days from order date to goods issue (1 Jan to 6 Jan is 5).

    Negative when goods issue precedes the order; NULL if a date is missing.
    """
    return F.datediff(_col(actual), _col(ordered)).cast("int")


def is_on_time(planned: Column | str, actual: Column | str, tolerance_hours: int = 24) -> Column:
    """True when goods issue is no later than the planned date plus the tolerance.

    Both dates are taken as midnight in a zone-free ``timestamp_ntz``, so a
    daylight-saving change can never shorten the tolerance.  The boundary is
    included.  NULL when either date is missing, never silently true.
    """
    planned_ts = _col(planned).cast("timestamp_ntz")
    actual_ts = _col(actual).cast("timestamp_ntz")
    limit = planned_ts + F.make_dt_interval(F.lit(0), F.lit(int(tolerance_hours)))
    return actual_ts <= limit


def is_in_full(ordered: Column | str, delivered: Column | str) -> Column:
    """True when the delivered quantity covers the order; over-delivery passes."""
    return _col(delivered) >= _col(ordered)


def is_otif(on_time: Column | str, in_full: Column | str) -> Column:
    """Three-valued AND: false if either flag is false, NULL if unknown."""
    return _col(on_time) & _col(in_full)


def delivery_status(has_header: Column | str, actual: Column | str) -> Column:
    """``unknown`` without a delivery header, ``in_transit`` with no goods
    issue date yet, else ``delivered``."""
    return (
        F.when(_col(has_header).isNull() | ~_col(has_header), F.lit(UNKNOWN))
        .when(_col(actual).isNull(), F.lit(IN_TRANSIT))
        .otherwise(F.lit(DELIVERED))
    )


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """100 * numerator / denominator as a double; NULL when the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double") * F.lit(100.0), _col(denominator).cast("double"))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
