"""Lookups against the small dimensions: locations, places, items, systems.

``orgs`` and ``places`` have a fixed size that does not grow with the ledger, so
they are broadcast explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reference SQL (DuckDB) of the location lookup, over the raw source tables.
ORG_COORDINATES_SQL = """WITH pl AS (SELECT DISTINCT * FROM places),
city AS (SELECT country_code, city, min((latitude, longitude)) AS c FROM pl WHERE city IS NOT NULL
         GROUP BY country_code, city),
ctry AS (SELECT country_code, min((latitude, longitude)) AS k FROM pl WHERE city IS NULL GROUP BY country_code)
SELECT o.org,
  CASE WHEN o.latitude IS NOT NULL AND o.longitude IS NOT NULL THEN o.latitude
       WHEN ci.c IS NOT NULL THEN ci.c[1] ELSE co.k[1] END AS latitude,
  CASE WHEN o.latitude IS NOT NULL AND o.longitude IS NOT NULL THEN o.longitude
       WHEN ci.c IS NOT NULL THEN ci.c[2] ELSE co.k[2] END AS longitude,
  CASE WHEN o.latitude IS NOT NULL AND o.longitude IS NOT NULL THEN 'org'
       WHEN ci.c IS NOT NULL THEN 'city' WHEN co.k IS NOT NULL THEN 'country' END AS source
FROM orgs o LEFT JOIN city ci ON ci.country_code = o.country AND ci.city = o.city
LEFT JOIN ctry co ON co.country_code = o.country"""


def org_coordinates(orgs: DataFrame, places: DataFrame) -> DataFrame:
    """Coordinates of each org: its own, else its city's, else its country's."""
    pl = places.distinct()
    best = F.min(F.struct("latitude", "longitude"))
    city = (pl.where(F.col("city").isNotNull()).groupBy("country_code", "city")
            .agg(best.alias("c")))
    country = pl.where(F.col("city").isNull()).groupBy("country_code").agg(best.alias("k"))
    o = orgs.alias("o")
    joined = (o.join(F.broadcast(city).alias("ci"),
                     (F.col("o.country") == F.col("ci.country_code")) & (F.col("o.city") == F.col("ci.city")),
                     "left")
              .join(F.broadcast(country).alias("co"), F.col("o.country") == F.col("co.country_code"), "left"))
    own = F.col("o.latitude").isNotNull() & F.col("o.longitude").isNotNull()
    src = (F.when(own, F.lit("org")).when(F.col("ci.c").isNotNull(), F.lit("city"))
           .when(F.col("co.k").isNotNull(), F.lit("country")))
    lat = (F.when(own, F.col("o.latitude")).when(F.col("ci.c").isNotNull(), F.col("ci.c.latitude"))
           .otherwise(F.col("co.k.latitude")))
    lon = (F.when(own, F.col("o.longitude")).when(F.col("ci.c").isNotNull(), F.col("ci.c.longitude"))
           .otherwise(F.col("co.k.longitude")))
    return joined.select(F.col("o.org").alias("org"), lat.alias("latitude"),
                         lon.alias("longitude"), src.alias("source"))


def family_tokens(text: Column) -> Column:
    """Item numbers of a typed family list: pieces between spaces and commas."""
    return F.filter(F.split(text, "[ ,]+"), lambda t: t != "")


def expand_family_items(families: DataFrame, text_col: str = "family_text") -> DataFrame:
    """Distinct items to search for a family list: each token and its repaired variant."""
    tok = families.select(F.explode(family_tokens(F.col(text_col))).alias("item"))
    return tok.unionByName(tok.select(F.concat("item", F.lit("-R")).alias("item"))).distinct()


def item_family_expansion(families: DataFrame, item_master: DataFrame,
                          text_col: str = "family_text") -> DataFrame:
    items = expand_family_items(families, text_col)
    catalog = item_master.select("item").distinct().withColumn("in_catalog", F.lit(True))
    return (items.join(catalog, "item", "left")
            .select("item", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")))


def family_frame(spark, family_text: str) -> DataFrame:
    return spark.createDataFrame([(family_text,)], "family_text string")


DECLARATION_REASONS = ["DOA/FOA", "DOI/FOI"]

RECENT_DECLARATION_COLUMNS = [
    "declaration_date", "pole", "region", "country", "item", "item_description", "reason_code", "qty",
    "engineer_id", "declarer_id", "system_id", "install_date", "request_number", "rma",
    "failure_description", "item_type", "value_usd", "order_number", "modality", "service_1",
    "service_4", "carrier", "waybill"]


def recent_failure_declarations(declarations: DataFrame, places: DataFrame, item_master: DataFrame,
                                systems: DataFrame, items: DataFrame, as_of, nd: int) -> DataFrame:
    """Recent dead-on-arrival / dead-on-install declarations of a family, newest first.

    ``items`` is the expanded family (one ``item`` column).  Each lookup is made
    unique on its key first, so a lookup never multiplies declaration rows.
    """
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp_ntz")
    lower = as_of_col - F.make_interval(days=F.lit(nd))
    decl = (declarations.join(items.select("item").distinct(), "item", "left_semi")
            .where((F.col("declaration_date") >= lower) & F.col("reason_code").isin(*DECLARATION_REASONS)
                   & (F.col("qty") != 0)))
    country = (places.where(F.col("city").isNull()).groupBy("country_code")
               .agg(F.min(F.struct("pole", "region", "country")).alias("p"))
               .select(F.col("country_code"), "p.pole", "p.region", "p.country"))
    im = item_master.select("item", "item_description", "item_type", "value_usd", "modality")
    sy = systems.select("system_id", "install_date", "service_1", "service_4")
    out = (decl.join(F.broadcast(country), "country_code", "left")
           .join(im, "item", "left")
           .join(sy, "system_id", "left"))
    return out.select(*RECENT_DECLARATION_COLUMNS).orderBy(F.col("declaration_date").desc())
