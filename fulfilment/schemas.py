"""Fixed schemas and keys of the source extracts.

Codes are strings so that leading zeros survive (``000010`` is not ``10``);
quantities are 32-bit integers and dates carry no time of day.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
D = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


VBAK = _schema(("VBELN", S), ("ERDAT", D), ("AUART", S), ("KUNNR", S), ("VKORG", S), ("VTWEG", S), ("SPART", S))
VBAP = _schema(("VBELN", S), ("POSNR", S), ("MATNR", S), ("WERKS", S), ("KWMENG", I), ("MEINS", S))
LIKP = _schema(("VBELN", S), ("LFART", S), ("ERDAT", D), ("LFDAT", D), ("WADAT_IST", D))
LIPS = _schema(
    ("VBELN", S), ("POSNR", S), ("VGBEL", S), ("VGPOS", S), ("MATNR", S),
    ("WERKS", S), ("LGORT", S), ("LFIMG", I), ("MEINS", S),
)
MARA = _schema(("MATNR", S), ("MAKTX", S), ("MATKL", S), ("MEINS", S))
MARD = _schema(("MATNR", S), ("WERKS", S), ("LGORT", S), ("LABST", I))
PLANT_BUSINESS_UNIT = _schema(("WERKS", S), ("BUSINESS_UNIT", S))
DELIVERY_TYPE_DECODE = _schema(("LFART", S), ("DESCRIPTION", S))
ACCESS_GRANTS = _schema(("role", S), ("business_unit", S), ("plant", S), ("storage_location", S))

# The eight ERP extracts, in load order, with their CSV file names.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "vbak": VBAK,
    "vbap": VBAP,
    "likp": LIKP,
    "lips": LIPS,
    "mara": MARA,
    "mard": MARD,
    "plant_business_unit": PLANT_BUSINESS_UNIT,
    "delivery_type_decode": DELIVERY_TYPE_DECODE,
}

SOURCE_FILES: dict[str, str] = {
    "vbak": "VBAK.csv",
    "vbap": "VBAP.csv",
    "likp": "LIKP.csv",
    "lips": "LIPS.csv",
    "mara": "MARA.csv",
    "mard": "MARD.csv",
    "plant_business_unit": "plant_business_unit.csv",
    "delivery_type_decode": "delivery_type_decode.csv",
}

ALL_SCHEMAS: dict[str, T.StructType] = {**SOURCE_SCHEMAS, "access_grants": ACCESS_GRANTS}

# Lookups that must be unique and non-NULL on their key before gold is built.
LOOKUP_KEYS: dict[str, tuple[str, ...]] = {
    "vbak": ("VBELN",),
    "vbap": ("VBELN", "POSNR"),
    "likp": ("VBELN",),
    "mara": ("MATNR",),
    "plant_business_unit": ("WERKS",),
    "delivery_type_decode": ("LFART",),
}

# Lookups that never grow with the data; they are safe to broadcast once a
# row count check confirms they are still small.
FIXED_LOOKUP_MAX_ROWS = 10_000
