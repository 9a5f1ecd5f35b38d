"""Small source tables built inside the tests.

Every row here is made up for the tests: codes, dates and quantities are
chosen to hit one rule each, including NULLs, repeated keys and references
that lead nowhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fulfilment.schemas import ALL_SCHEMAS

D = dt.date


def frame(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, ALL_SCHEMAS[table])


PLANTS = [("1000", "North"), ("2000", "South"), ("3000", "West"), ("4000", None)]
TYPES = [("LF", "Outbound delivery"), ("LR", "Return delivery")]
MATERIALS = [
    ("000000000000000001", "Bolt", "RAW", "EA"),
    ("000000000000000002", " Nut ", "FIN", "EA"),
    ("000000000000000003", None, "PACK", "KG"),
]
ORDERS = [
    ("0000000001", D(2025, 1, 1), "TA", "C1", "S1", "10", "00"),
    ("0000000002", D(2025, 1, 1), "TA", "C2", "S1", "10", "00"),
    ("0000000003", D(2025, 1, 1), "RE", None, "S1", "10", "00"),
]
LINES = [
    ("0000000001", "000010", "000000000000000001", "1000", 100, "EA"),
    ("0000000001", "000020", "000000000000000002", "2000", 100, "EA"),
    ("0000000002", "000010", "000000000000000001", "3000", 100, "EA"),
    ("0000000002", "000020", "000000000000000003", "4000", 50, "KG"),
    ("0000000003", "000010", "000000000000000001", "1000", 10, "EA"),
    ("0000000009", "000010", "000000000000000001", "1000", 10, "EA"),
]
HEADERS = [
    # on the planned day
    ("8000000001", "LF", D(2025, 1, 1), D(2025, 1, 6), D(2025, 1, 6)),
    # two days late
    ("8000000002", "LF", D(2025, 1, 1), D(2025, 1, 6), D(2025, 1, 8)),
    # one day late: within the 24-hour tolerance
    ("8000000003", "LR", D(2025, 1, 1), D(2025, 1, 6), D(2025, 1, 7)),
    # no planned date
    ("8000000004", "LF", D(2025, 1, 1), None, D(2025, 1, 7)),
    # in transit
    ("8000000005", "ZZ", D(2025, 1, 1), D(2025, 1, 9), None),
    # header without items
    ("8000000006", "LF", D(2025, 1, 1), D(2025, 1, 9), D(2025, 1, 9)),
]
ITEMS = [
    # full quantity on the day
    ("8000000001", "000001", "0000000001", "000010", "000000000000000001", "1000", "0001", 100, "EA"),
    # repeated key: exact copy and a lower copy; the 100 row survives
    ("8000000001", "000001", "0000000001", "000010", "000000000000000001", "1000", "0001", 100, "EA"),
    ("8000000001", "000001", "0000000001", "000010", "000000000000000001", "1000", "0001", 99, "EA"),
    # 60 of 100, two days late
    ("8000000002", "000001", "0000000001", "000020", "000000000000000002", "2000", "0001", 60, "EA"),
    # 110 of 100, one day late
    ("8000000003", "000001", "0000000002", "000010", "000000000000000001", "3000", "0002", 110, "EA"),
    # no planned date; plant with a NULL unit
    ("8000000004", "000001", "0000000002", "000020", "000000000000000003", "4000", None, 50, "KG"),
    # in transit, unknown delivery type
    ("8000000005", "000001", "0000000003", "000010", "000000000000000001", "1000", "0001", 10, "EA"),
    # orphan: the order line does not exist; unknown material and plant
    ("8000000007", "000001", "0000000001", "000990", "000000000000000077", "9999", "0001", 5, "EA"),
    # order line exists but its order header does not
    ("8000000001", "000002", "0000000009", "000010", "000000000000000001", "1000", "0003", None, "EA"),
]
STOCK = [
    ("000000000000000001", "1000", "0001", 500),
    ("000000000000000001", "2000", "0001", 0),
    ("000000000000000002", "2000", "0001", None),
    ("000000000000000077", "3000", "0002", 7),
]
GRANTS = [
    ("north_analyst", "North", None, None),
    ("north_analyst", "North", None, None),
    ("south_site", "South", "2000", "0001"),
    ("nobody", None, None, None),
]


def sources(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "vbak": frame(spark, "vbak", ORDERS),
        "vbap": frame(spark, "vbap", LINES),
        "likp": frame(spark, "likp", HEADERS),
        "lips": frame(spark, "lips", ITEMS),
        "mara": frame(spark, "mara", MATERIALS),
        "mard": frame(spark, "mard", STOCK),
        "plant_business_unit": frame(spark, "plant_business_unit", PLANTS),
        "delivery_type_decode": frame(spark, "delivery_type_decode", TYPES),
        "access_grants": frame(spark, "access_grants", GRANTS),
    }
