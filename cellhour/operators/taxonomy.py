"""Weather taxonomies: category -> codes tables turned into code -> category lookups.

A taxonomy is a set of rows (taxonomy, category, codes).  Categorisation is a
broadcast join against the inverted lookup, never a Python UDF.  A lookup that
lists a code under two categories would fan out that join, so building one fails
the job instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellhour.operators.sizing import broadcast_if_small
from cellhour.settings import DEFAULT_TAXONOMY

OTHER = "other"
# Upper bound on lookup rows that may be broadcast: a weather taxonomy maps a
# few hundred codes at most.
LOOKUP_BROADCAST_ROWS = 100_000


def taxonomy_lookup(code_taxonomy: DataFrame, taxonomy: str = DEFAULT_TAXONOMY) -> DataFrame:
    """One row per code listed under ``taxonomy`` with its category.

    Null list elements give no row; category names are kept exactly as stored.
    Evaluating the result raises an error if a code is listed under two
    categories, so a job built on an ambiguous taxonomy fails without output.  The
    check is a filter, so it also runs where only codes or a count are read.
    """
    pairs = (
        code_taxonomy.where(F.col("taxonomy") == F.lit(taxonomy))
        .select(F.col("category").alias("weather_category"), F.explode("codes").alias("weather_code"))
        .where(F.col("weather_code").isNotNull())
        .distinct()
    )
    per_code = Window.partitionBy("weather_code")
    message = F.format_string("taxonomy %s lists weather code %d twice", F.lit(taxonomy), F.col("weather_code"))
    single = F.when(F.col("listings") > 1, F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
    listed = pairs.withColumn("listings", F.count(F.lit(1)).over(per_code)).where(single)
    return listed.select("weather_code", "weather_category")


def lookup_for_join(lookup: DataFrame) -> DataFrame:
    """The lookup, marked for broadcast when its row count is proven small."""
    return broadcast_if_small(lookup, LOOKUP_BROADCAST_ROWS)


def categorize(
    observations: DataFrame, lookup: DataFrame, code: str = "weather_code", other: str | None = OTHER
) -> DataFrame:
    """Adds ``weather_category``: the category listing the code, else ``other``.

    With ``other=None`` observations with unlisted or null codes are dropped
    instead (an inner join).  Row count never grows: the lookup has one row per code.
    """
    small = lookup_for_join(lookup).withColumnRenamed("weather_code", "_lookup_code")
    how = "left" if other is not None else "inner"
    joined = observations.join(small, F.col(code) == F.col("_lookup_code"), how).drop("_lookup_code")
    if other is not None:
        joined = joined.withColumn("weather_category", F.coalesce(F.col("weather_category"), F.lit(other)))
    return joined


def taxonomy_categories(code_taxonomy: DataFrame, taxonomy: str = DEFAULT_TAXONOMY) -> DataFrame:
    """Every category name of ``taxonomy``, listed codes or not."""
    return (
        code_taxonomy.where(F.col("taxonomy") == F.lit(taxonomy))
        .select(F.col("category").alias("weather_category"))
        .distinct()
    )


def taxonomy_validation(code_taxonomy: DataFrame) -> DataFrame:
    """Defects that make categorisation ambiguous or silently wrong, per taxonomy.

    Issues: a code under two categories, a null element, an empty category, a
    name with leading or trailing white space, and names that clash once trimmed
    and lower-cased.  A clean taxonomy gives no rows.
    """
    rows = code_taxonomy.select("taxonomy", "category", "codes").distinct()
    elements = rows.select("taxonomy", "category", F.explode_outer("codes").alias("code"))

    in_two = (
        elements.where(F.col("code").isNotNull())
        .groupBy("taxonomy", "code")
        .agg(F.count_distinct("category").alias("categories"))
        .where(F.col("categories") > 1)
        .select("taxonomy", F.lit("code_in_two_categories").alias("issue"), F.col("code").cast("string").alias("detail"))
    )
    null_code = (
        rows.where(F.exists("codes", lambda c: c.isNull()))
        .select("taxonomy", F.lit("null_code").alias("issue"), F.col("category").alias("detail"))
    )
    empty = rows.where(F.size("codes") == 0).select(
        "taxonomy", F.lit("empty_category").alias("issue"), F.col("category").alias("detail")
    )
    untrimmed = rows.where(F.col("category").rlike(r"^\s|\s$")).select(
        "taxonomy", F.lit("untrimmed_name").alias("issue"), F.col("category").alias("detail")
    )
    folded = F.lower(F.regexp_replace(F.col("category"), r"^\s+|\s+$", ""))
    clash = (
        rows.select("taxonomy", "category", folded.alias("folded"))
        .groupBy("taxonomy", "folded")
        .agg(F.count_distinct("category").alias("names"))
        .where(F.col("names") > 1)
        .select("taxonomy", F.lit("case_clash").alias("issue"), F.col("folded").alias("detail"))
    )
    return in_two.unionByName(null_code).unionByName(empty).unionByName(untrimmed).unionByName(clash).distinct()
