"""Parsing and file selection for the paginated JSON catalogue of death files."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifeledger.concurrency import side_by_side
from lifeledger.operators.lookups import look_up
from lifeledger.workspace import materialize

log = logging.getLogger(__name__)

PAGE_SCHEMA = "struct<data: array<struct<format: string, title: string, url: string>>>"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# File selection criteria. Monthly and fourth-quarter files duplicate records in other files.
DEATH_FILE_FORMAT = "txt"
TITLE_MARKER = "deces-"
MONTHLY_PATTERN = "(?i)m"
FOURTH_QUARTER_PATTERN = "(?i)t4"

_RESPONSE_KEY = ("crawl_id", "page", "fetched_at")


def parse_bodies(pages: DataFrame) -> DataFrame:
    """Return `digest` and `resources` per distinct body that is a JSON object with a data array.

    The catalogue rarely changes between crawls, so there are far fewer distinct bodies than pages.
    """
    # The JSON parser stops after the first value. Wrap the body in an array with a sentinel
    # element so that trailing text fails parsing instead of being silently ignored.
    wrapped_body = F.concat(F.lit("["), F.col("body"), F.lit(",{}]"))
    parsed = F.from_json(wrapped_body, f"array<{PAGE_SCHEMA}>", STRICT_JSON_OPTIONS)
    resources = F.when(F.array_size("values") == 2, F.get("values", 0)["data"])
    return (
        pages.select("body")
        .distinct()
        .select(_body_digest(), parsed.alias("values"))
        .select(
            "digest", F.explode(F.array_compact(F.array(resources))).alias("resources")
        )
    )


def read_listings(pages: DataFrame) -> DataFrame:
    """Return one row per listed resource, up to the first empty page of each crawl.

    Pages saved more than once are deduplicated. Malformed pages are skipped and logged.
    """
    spark = pages.sparkSession
    bodies, responses = side_by_side(
        spark,
        lambda: materialize(parse_bodies(pages), "catalog-bodies"),
        lambda: materialize(
            pages.select(*_RESPONSE_KEY, _body_digest()).distinct(), "catalog-answers"
        ),
    )
    crawl_ends, _ = side_by_side(
        spark,
        lambda: materialize(_find_crawl_ends(responses, bodies), "crawl-ends"),
        lambda: _report_unreadable(responses.join(bodies, "digest", "anti")),
    )
    within_crawl = F.col("end").isNull() | (F.col("page") <= F.col("end"))
    included_responses = look_up(responses, crawl_ends, "crawl_id").filter(within_crawl)
    return (
        look_up(included_responses, bodies, "digest", "inner", source=responses)
        .select(*_RESPONSE_KEY, F.posexplode("resources"))
        .select(*_RESPONSE_KEY, (F.col("pos") + 1).alias("position"), "col.*")
    )


def exclusion_reason() -> Column:
    """Return the reason a listing is excluded, or null if it is a death file to fetch."""
    title = F.col("title")
    return (
        F.when(~F.col("format").eqNullSafe(DEATH_FILE_FORMAT), "other_format")
        .when(title.isNull() | ~title.contains(TITLE_MARKER), "other_title")
        .when(title.rlike(MONTHLY_PATTERN), "monthly")
        .when(title.rlike(FOURTH_QUARTER_PATTERN), "fourth_quarter")
    )


def with_verdict(listings: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Add each listing's `verdict`: its `exclusion_reason` if any, else `present` or `pending`."""
    download_status = F.when(F.col("file_name").isNull(), "pending").otherwise(
        "present"
    )
    return listings.join(
        landed_files, F.col("title") == F.col("file_name"), "left"
    ).select(
        *listings.columns,
        F.coalesce(exclusion_reason(), download_status).alias("verdict"),
    )


def select_files_to_fetch(listings: DataFrame) -> DataFrame:
    """Return the `title` of each death file to fetch, with the `url` of its earliest listing."""
    is_url_null = F.col("url").isNull()
    sort_key = F.struct(
        "fetched_at", "crawl_id", "page", "position", is_url_null, "url"
    )
    return (
        listings.filter(exclusion_reason().isNull())
        .groupBy("title")
        .agg(F.min(sort_key)["url"].alias("url"))
    )


def build_title_history(listings: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Build a numbered version history of each title's URLs.

    `needs_refetch` flags a republished title's latest version if first seen after the download.
    """
    versions = (
        listings.dropna(subset=["title", "url"])
        .groupBy("title", "url")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count_distinct("crawl_id").alias("crawls"),
        )
    )
    is_latest_revision = (F.col("version_no") == F.col("versions")) & (
        F.col("version_no") > 1
    )
    needs_refetch = is_latest_revision & (F.col("landed_at") < F.col("first_seen"))
    return (
        _number_versions(versions)
        .join(landed_files, F.col("title") == F.col("file_name"), "left")
        .withColumn("needs_refetch", needs_refetch.eqNullSafe(True))
        .select(
            "title",
            "url",
            "version_no",
            "first_seen",
            "last_seen",
            "crawls",
            "needs_refetch",
        )
    )


def _number_versions(versions: DataFrame) -> DataFrame:
    """Add `version_no` and the title's total number of `versions`.

    A title whose URL changes on every request has as many versions as listings. To limit window
    partition skew, rank versions within the day first seen and offset by the count of prior days.
    """
    with_day = materialize(
        versions.withColumn("day", F.to_date("first_seen")), "title-versions"
    )
    by_title = Window.partitionBy("title")
    daily_counts = with_day.groupBy("title", "day").count()
    offsets = daily_counts.select(
        "title",
        "day",
        (F.sum("count").over(by_title.orderBy("day")) - F.col("count")).alias(
            "earlier"
        ),
        F.sum("count").over(by_title).alias("versions"),
    )
    within_day = Window.partitionBy("title", "day").orderBy("first_seen", "url")
    version_no = F.col("earlier") + F.row_number().over(within_day)
    return with_day.join(offsets, ["title", "day"]).withColumn(
        "version_no", version_no.cast("int")
    )


def _body_digest() -> Column:
    return F.unhex(F.sha2("body", 256)).alias("digest")


def _find_crawl_ends(responses: DataFrame, bodies: DataFrame) -> DataFrame:
    """Return the first empty page number as `end`, for each crawl that has one."""
    empty_pages = responses.join(
        bodies.filter(F.array_size("resources") == 0), "digest", "semi"
    )
    return empty_pages.groupBy("crawl_id").agg(F.min("page").alias("end"))


def _report_unreadable(malformed_pages: DataFrame) -> None:
    count, first = malformed_pages.agg(
        F.count("*"), F.min(F.struct("crawl_id", "page"))
    ).first()
    if count:
        log.warning(
            "%d unreadable catalogue pages, the first in crawl %d, page %d",
            count,
            *first,
        )
