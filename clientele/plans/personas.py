"""Demographic personas of app users: country, device, gender and age band,
valued by purchase price and tiered D (lowest) to A (highest).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.plans.cltv import QUARTILE_LABELS, fixed_tiers, value_tiers

# Right-closed age bands: (0, 18], (18, 24], (24, 30], (30, 51], and above 51.
AGE_EDGES = (0, 18, 24, 30, 51)
AGE_LABELS = ("0_18", "19_24", "25_30", "31_50", "51+")
# Fixed price edges for persona tiers D, C, B, A.
PERSONA_PRICE_EDGES = (350, 400, 450)
PERSON_COLUMNS = ["country", "device", "gender", "age"]


def age_band(age: F.Column, edges: Sequence[int] = AGE_EDGES,
             labels: Sequence[str] = AGE_LABELS) -> F.Column:
    """Band label of ``age``; null for a null age or one at or below the first edge.
    The last band has no upper limit."""
    expr = None
    for upper, label in zip(edges[1:], labels):
        cond = age <= F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.otherwise(F.lit(labels[len(edges) - 1]))
    return F.when(age > F.lit(edges[0]), expr)


def persona_key(df: DataFrame) -> F.Column:
    """``country_DEVICE_gender_band``; only the device is upper-cased; null if any part is."""
    return F.concat(F.col("country"), F.lit("_"), F.upper(F.col("device")), F.lit("_"),
                    F.col("gender"), F.lit("_"), F.col("age_band"))


def persona_input_join(purchases: DataFrame, users: DataFrame) -> DataFrame:
    """Each purchase with its user's attributes (inner join on uid)."""
    return purchases.select("uid", "date", "price").join(
        users.select("uid", *PERSON_COLUMNS), "uid", "inner")


def complete_rows(joined: DataFrame) -> DataFrame:
    """Rows with no null column, with their age band; rows with no band dropped."""
    return (joined.na.drop().withColumn("age_band", age_band(F.col("age")))
            .where(F.col("age_band").isNotNull()))


def persona_values(joined: DataFrame, method: str = "purchase_mean") -> DataFrame:
    """Per persona: ``price`` = mean purchase price (``purchase_mean``), or the mean of
    per-exact-age spending totals (``age_total_mean``)."""
    rows = complete_rows(joined)
    if method == "age_total_mean":
        totals = rows.groupBy("country", "device", "gender", "age", "age_band") \
            .agg(F.sum("price").alias("price"))
        rows = totals
    elif method != "purchase_mean":
        raise ValueError(f"unknown persona value method: {method}")
    return rows.withColumn("persona", persona_key(rows)).groupBy("persona") \
        .agg(F.avg("price").alias("price"))


def persona_tiers(personas: DataFrame, edges: Sequence[float] | None = None) -> DataFrame:
    """Add ``segment`` D..A by quartile over personas, or by fixed price ``edges``."""
    if edges is None:
        return value_tiers(personas, "price", QUARTILE_LABELS, out="segment")
    return personas.withColumn("segment", fixed_tiers(F.col("price"), edges, QUARTILE_LABELS))


def classify_users(new_users: DataFrame, personas: DataFrame) -> DataFrame:
    """Expected spend and tier of each new user from the persona with exactly their key."""
    keyed = new_users.withColumn("age_band", age_band(F.col("age"))) \
        .withColumn("persona", F.concat(F.col("country"), F.lit("_"), F.upper(F.col("device")),
                                        F.lit("_"), F.col("gender"), F.lit("_"), F.col("age_band")))
    return keyed.join(personas.select("persona", "price", "segment"), "persona", "left").select("uid", "persona", "price", "segment")


def acquisition_value(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per persona: registered users, how many of them ever buy, and revenue per registered user.

    Users without a persona (a null or out-of-range attribute) are left out, as are purchases by
    unknown users. Purchases are summed per user before they meet the users, so every user counts
    once however often they buy. A purchase without a price counts, but adds nothing.
    """
    per_user = purchases.groupBy("uid").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("price").cast("decimal(38,10)")).alias("spent"))
    banded = users.withColumn("age_band", age_band(F.col("age")))
    known = banded.select("uid", persona_key(banded).alias("persona")).where("persona is not null")
    revenue = F.coalesce(F.sum("spent").cast("double"), F.lit(0.0))
    return known.join(per_user, "uid", "left").groupBy("persona").agg(
        F.count(F.lit(1)).alias("n_users"), F.count("n").alias("n_buyers"),
        (F.count("n") / F.count(F.lit(1))).alias("conversion"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_purchases"), revenue.alias("revenue"),
        (revenue / F.count(F.lit(1))).alias("revenue_per_user"))


def drill_down(rows: DataFrame, dims: Sequence[str] = ("country", "device", "gender", "age_band"),
               measure: str = "price") -> DataFrame:
    """Mean and count of ``measure`` for each prefix of ``dims`` (a rollup without the
    grand total); ``level`` is the prefix length."""
    dims = list(dims)
    g = rows.rollup(*dims).agg(F.avg(measure).alias("price_mean"),
                               F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_gid"))
    levels = {((1 << (len(dims) - k)) - 1): k for k in range(1, len(dims) + 1)}
    level = None
    for gid, k in levels.items():
        cond = F.col("_gid") == F.lit(gid)
        level = F.when(cond, F.lit(k)) if level is None else level.when(cond, F.lit(k))
    return g.where(F.col("_gid") != F.lit((1 << len(dims)) - 1)).select(
        level.cast("int").alias("level"), *dims, "price_mean", F.col("n").cast("bigint"))


# ---------------------------------------------------------------------------
# Jobs over a data folder.
# ---------------------------------------------------------------------------

def _tables(spark, data_dir):
    from clientele.sources.tables import read_table
    return read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "users")


def age_bands_job(spark, data_dir: str) -> DataFrame:
    """Each app user with their age band."""
    from clientele.sources.tables import read_table
    users = read_table(spark, data_dir, "users")
    return users.select("uid", "age", age_band(F.col("age")).alias("age_band"))


def persona_input_join_job(spark, data_dir: str) -> DataFrame:
    """Purchases joined to their users' attributes."""
    return persona_input_join(*_tables(spark, data_dir))


def personas_of(spark, data_dir: str, method: str = "purchase_mean",
                edges: Sequence[float] | None = None) -> DataFrame:
    values = persona_values(persona_input_join(*_tables(spark, data_dir)), method)
    return persona_tiers(values.persist(StorageLevel.MEMORY_AND_DISK), edges)


def persona_report_job(spark, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Personas valued by mean purchase price, quartile tiers D..A; the new users'
    classification is written under ``out_dir``."""
    from clientele.session import output_dir
    from clientele.sources.export import export_table
    from clientele.sources.tables import read_table
    personas = personas_of(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    base = out_dir or output_dir(spark, "persona_report")
    export_table(classify_users(read_table(spark, data_dir, "new_users"), personas),
                 f"{base}/new_user_classes", "csv")
    return personas.select("persona", "price", "segment")


def persona_values_age_total_job(spark, data_dir: str) -> DataFrame:
    """Personas valued by the mean of per-age spending totals, quartile tiers."""
    return personas_of(spark, data_dir, "age_total_mean").select("persona", "price", "segment")


def persona_tiers_fixed_edges_job(spark, data_dir: str,
                                  edges: Sequence[float] = PERSONA_PRICE_EDGES) -> DataFrame:
    """Personas tiered by fixed price edges."""
    return personas_of(spark, data_dir, edges=edges).select("persona", "price", "segment")


def classify_new_users_job(spark, data_dir: str) -> DataFrame:
    """Expected spend and tier for new users from their persona."""
    from clientele.sources.tables import read_table
    return classify_users(read_table(spark, data_dir, "new_users"), personas_of(spark, data_dir))


def persona_drill_down_job(spark, data_dir: str) -> DataFrame:
    """Mean price and count by country, then adding device, gender and age band."""
    return drill_down(complete_rows(persona_input_join(*_tables(spark, data_dir))))


def persona_acquisition_value_job(spark, data_dir: str) -> DataFrame:
    """Conversion and revenue per registered user of each persona, non-buyers included."""
    purchases, users = _tables(spark, data_dir)
    return acquisition_value(users, purchases)
