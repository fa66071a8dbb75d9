"""The site dimension: tracked cities and their chart regions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from gloomcast.functions.text import lower_case
from gloomcast.operators.relational import lookup_join
from gloomcast.schemas import LOCATION_COLUMNS


def build_site_dimension(sites: DataFrame, country_names: DataFrame) -> DataFrame:
    """Add the country name used in chart requests, defaulting to the lowercase country code."""
    return lookup_join(sites, country_names, ["country"], "left").select(
        *LOCATION_COLUMNS,
        coalesce("country_name", lower_case(col("country"))).alias("country_name"),
        col("country_name").isNull().alias("name_defaulted"),
    )


def enrich_with_site(df: DataFrame, sites: DataFrame, how: str = "inner") -> DataFrame:
    """Add the country, region and coordinates of each row's city."""
    return lookup_join(df, sites.select(*LOCATION_COLUMNS), ["city"], how)


def select_representative_sites(sites: DataFrame) -> DataFrame:
    """Return the ``city`` that sorts last by name in each region, with its ``country``."""
    last_site = F.max(struct("city", "country")).alias("site")
    return sites.groupBy("region").agg(last_site).select("region", "site.*")
