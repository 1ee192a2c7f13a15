"""Place name lookup built from birthplaces, as records give only a code for the place of death."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeledger.functions.places import ABROAD_PREFIX, is_non_empty


def commune_names(deaths: DataFrame) -> DataFrame:
    """Return each commune's `code` with its most frequent upper-cased birthplace name as `nom`.

    Ties are broken by code point order. Low `agreement` or many `spellings` suggest a renamed or
    merged commune, or a placeholder code.
    """
    code = F.col("code_lieu_naissance")
    name = F.upper(F.trim("commune_naissance"))
    name_counts = (
        deaths.filter(
            is_non_empty("code_lieu_naissance") & ~code.startswith(ABROAD_PREFIX)
        )
        .groupBy(code.alias("code"), name.alias("nom"))
        .agg(F.count("*").alias("votes"))
        .filter(is_non_empty("nom"))
    )
    return name_counts.groupBy("code").agg(
        F.min(F.struct(-F.col("votes"), "nom"))["nom"].alias("nom"),
        F.sum("votes").alias("records"),
        F.count("*").alias("spellings"),
        (F.max("votes") / F.sum("votes")).alias("agreement"),
    )
