"""Why deliveries are late, and what service looks like to the customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulfilment.functions import rules
from fulfilment.operators import silver


def late_delivery_root_cause(fact: DataFrame, marc: DataFrame) -> DataFrame:
    """Late delivered items per unit and cause, against the standard lead time.

    The limit is the order date plus the standard lead time of the item's material
    and plant, with one day of tolerance.  An item is late when it missed its plan
    or the limit, and the cause says whether plan, goods issue or both were beyond
    the limit.
    """
    standard = silver.broadcast_if_small(
        marc.select(F.col("MATNR").alias("material_id"), F.col("WERKS").alias("plant"), "PLIFZ"),
        silver.MATERIAL_BROADCAST_MAX_ROWS,
    )
    issued, planned, limit = F.col("actual_delivery_date"), F.col("planned_delivery_date"), F.col("_limit")
    late = (
        fact.where(F.col("delivery_status") == rules.DELIVERED)
        .join(standard, ["material_id", "plant"], "left")
        .withColumn("_limit", F.date_add("order_date", F.col("PLIFZ") + 1))
        .where(~F.col("is_on_time") | (issued > limit))
    )
    cause = (
        F.when(limit.isNull(), "no_standard")
        .when(issued <= limit, "tight_plan")
        .when(planned.isNull(), "no_plan")
        .when(planned <= limit, "goods_issue")
        .when(F.col("is_on_time"), "planning")
        .otherwise("both")
    )
    return late.groupBy("business_unit", cause.alias("cause")).agg(
        F.count(F.lit(1)).alias("items"), F.avg(F.datediff(issued, limit)).alias("mean_days_over")
    )


def otif_proof_of_delivery(fact: DataFrame, times: DataFrame) -> DataFrame:
    """OTIF per unit dated by goods issue and by receipt at the customer.

    Only items with all three times and a known quantity are compared, so both
    rates have the same denominator.  Times are local and take no part in clock
    changes.
    """
    local = [F.col(c).cast("timestamp_ntz").alias(c) for c in ("PLANNED_AT", "ISSUED_AT", "RECEIVED_AT")]
    timed = times.select(F.col("VBELN").alias("delivery_id"), *local).dropna()
    latest = F.col("PLANNED_AT") + F.expr("INTERVAL 24 HOURS")
    compared = (
        fact.where(F.col("is_in_full").isNotNull())
        .join(timed, "delivery_id")
        .select(
            "business_unit",
            (F.col("is_in_full") & (F.col("ISSUED_AT") <= latest)).alias("_issue"),
            (F.col("is_in_full") & (F.col("RECEIVED_AT") <= latest)).alias("_receipt"),
        )
    )
    counts = compared.groupBy("business_unit").agg(
        F.count(F.lit(1)).alias("compared_items"),
        F.count_if("_issue").alias("issue_otif_items"),
        F.count_if("_receipt").alias("receipt_otif_items"),
        F.count_if(F.col("_issue") != F.col("_receipt")).alias("changed_items"),
    )
    return counts.select(
        "*",
        rules.pct("issue_otif_items", "compared_items").alias("issue_otif_pct"),
        rules.pct("receipt_otif_items", "compared_items").alias("receipt_otif_pct"),
    )
