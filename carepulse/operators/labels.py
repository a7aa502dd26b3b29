"""Likely meaning of service labels that cleaning doesn't know.

Only distinct labels are compared. Two spellings within n edits of each other
have a shorter spelling in common that is n or fewer deletions away from both,
so a join on shortened spellings finds all candidates, and the exact distance
is computed for those only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse import config


def plain_spelling(label: Column) -> Column:
    """Label in lower case, without white space at either end."""
    return F.lower(F.regexp_replace(label, r"(?U)^\s+|\s+$", ""))


def shortened_spellings(text: Column, deletions: int) -> Column:
    """All distinct texts left after taking up to ``deletions`` characters out of ``text``."""
    found = F.array(text)
    for _ in range(deletions):
        shorter = F.transform(
            found,
            lambda t: F.transform(
                F.sequence(F.lit(1), F.greatest(F.char_length(t), F.lit(1))),
                lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.char_length(t))),
            ),
        )
        found = F.array_distinct(F.concat(found, F.flatten(shorter)))
    return found


def known_names(services: DataFrame) -> DataFrame:
    """(name, category): plain spellings of the catalogue's categories and of their aliases."""
    aliases = F.create_map(*[F.lit(x) for pair in config.CATEGORY_ALIASES.items() for x in pair])
    categories = services.select(F.col("service_category").alias("category")).where("category is not null").distinct()
    spelled = F.map_keys(F.map_filter(aliases, lambda _, category: category == F.col("category")))
    names = categories.select("category", F.explode(F.concat(F.array("category"), spelled)).alias("name"))
    return names.select(plain_spelling(F.col("name")).alias("name"), "category").distinct()


def service_label_suggestions(raw: DataFrame, services: DataFrame, max_distance: int = 2) -> DataFrame:
    """Every unknown service label with its number of raw visits and the category it probably means.

    The suggestion is the category with the nearest known name, the first in
    code point order among equally near ones, and null if the nearest is more
    than ``max_distance`` edits away.
    """
    categories = services.select(F.col("service_category").alias("label")).distinct()
    labels = raw.where(F.col("service_category").isNotNull() & ~F.col("service_category").isin(*config.CATEGORY_ALIASES))
    unknown = labels.groupBy(F.col("service_category").alias("label")).agg(F.count(F.lit(1)).alias("visits"))
    unknown = unknown.join(categories, "label", "left_anti").withColumn("plain", plain_spelling(F.col("label")))

    names = known_names(services)
    # A label longer than every name by more than the edits allowed has no match.
    longest = names.agg(F.coalesce(F.max(F.char_length("name")), F.lit(0))).first()[0] + max_distance
    plain = unknown.select("plain").where(F.char_length("plain") <= longest).distinct()
    by_name = names.withColumn("shorter", F.explode(shortened_spellings(F.col("name"), max_distance)))
    by_label = plain.withColumn("shorter", F.explode(shortened_spellings(F.col("plain"), max_distance)))
    pairs = by_label.join(by_name, "shorter").select("plain", "name", "category").distinct()
    near = pairs.withColumn("distance", F.levenshtein("plain", "name")).where(F.col("distance") <= max_distance)
    best = near.groupBy("plain").agg(F.min(F.struct("distance", "category")).alias("best"))
    return unknown.join(best, "plain", "left").select(
        "label", "visits", F.col("best.category").alias("suggested_category"), F.col("best.distance").alias("distance")
    )
