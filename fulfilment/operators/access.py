"""Row and column filters by role.

Grants are rows ``(role, business_unit, plant, storage_location)``; a NULL
plant or location means all of them and a NULL unit grants nothing.  Access
is denied by default: no matching grant, no rows.  These are query filters
applied before any aggregation - not a security boundary, since anyone who
can read the underlying files can bypass them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulfilment.session import broadcast_if_small

# Grants are a hand-maintained list; beyond this many rows they are joined
# with a shuffle instead of being shipped to every executor.
GRANTS_BROADCAST_MAX_ROWS = 100_000

# Which roles may see each restricted column.
DEFAULT_COLUMN_POLICY: Mapping[str, Sequence[str]] = {"customer_id": ("cs_manager", "ops_global")}


def role_grants(grants: DataFrame, roles: Iterable[str]) -> DataFrame:
    """The distinct grants of the listed roles that name a business unit."""
    roles = list(roles)
    g = grants.where(F.col("role").isin(roles) & F.col("business_unit").isNotNull()) if roles else grants.where(F.lit(False))
    return g.select(
        F.col("business_unit").alias("_g_unit"),
        F.col("plant").alias("_g_plant"),
        F.col("storage_location").alias("_g_loc"),
    ).distinct()


def _unit_grants(grants: DataFrame, roles: Iterable[str]) -> DataFrame:
    g = role_grants(grants, roles)
    return g.where(F.col("_g_plant").isNull() & F.col("_g_loc").isNull()).select("_g_unit").distinct()


def row_security_business_unit(df: DataFrame, grants: DataFrame, roles: Iterable[str]) -> DataFrame:
    """Rows whose ``business_unit`` the roles are granted as a whole unit.

    A left semi join: each row appears at most once however many grants
    match, and rows with a NULL unit never match.
    """
    g = broadcast_if_small(_unit_grants(grants, roles), GRANTS_BROADCAST_MAX_ROWS)
    return df.join(g, df["business_unit"] == g["_g_unit"], "left_semi")


def row_security_warehouse(df: DataFrame, grants: DataFrame, roles: Iterable[str]) -> DataFrame:
    """Rows of a unit, plant or location the roles are granted.

    Semi join on the unit with a residual condition on plant and location,
    where a NULL in the grant matches any value.
    """
    g = broadcast_if_small(role_grants(grants, roles), GRANTS_BROADCAST_MAX_ROWS)
    cond = (
        (df["business_unit"] == g["_g_unit"])
        & (g["_g_plant"].isNull() | (g["_g_plant"] == df["plant"]))
        & (g["_g_loc"].isNull() | (g["_g_loc"] == df["storage_location"]))
    )
    return df.join(g, cond, "left_semi")


def column_security(
    df: DataFrame,
    roles: Iterable[str],
    policy: Mapping[str, Sequence[str]] = DEFAULT_COLUMN_POLICY,
) -> DataFrame:
    """Replace each restricted column with a typed NULL unless one of the
    roles may see it.  Row count, column order and types are unchanged."""
    roles = set(roles)
    cols = []
    for f in df.schema.fields:
        allowed = policy.get(f.name)
        if allowed is not None and not roles.intersection(allowed):
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def access_matrix(df: DataFrame, grants: DataFrame) -> DataFrame:
    """All and visible rows of each business unit for every role with a grant.

    Rows are counted per unit, plant and location first; those few counts are then
    checked against each role's grants, so no row is looked at once per role.
    """
    roles = [r["role"] for r in grants.select("role").distinct().collect()]
    place = ["business_unit", "plant", "storage_location"]
    places = df.groupBy(*place).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "role", F.explode(F.array(*map(F.lit, roles)).cast("array<string>"))
    )
    g = grants.select("role", *[F.col(c).alias(f"_g_{c}") for c in place])
    seen = places.join(
        g,
        (places["role"] == g["role"])
        & (F.col("business_unit") == F.col("_g_business_unit"))
        & (F.col("_g_plant").isNull() | (F.col("_g_plant") == F.col("plant")))
        & (F.col("_g_storage_location").isNull() | (F.col("_g_storage_location") == F.col("storage_location"))),
        "left_semi",
    )
    counted = places.select("role", "business_unit", F.col("_n").alias("_all"), F.lit(0).alias("_seen")).unionByName(
        seen.select("role", "business_unit", F.lit(0).alias("_all"), F.col("_n").alias("_seen"))
    )
    return counted.groupBy("role", "business_unit").agg(
        F.sum("_all").alias("total_items"), F.sum("_seen").alias("visible_items")
    )
