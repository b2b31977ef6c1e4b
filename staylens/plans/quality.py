"""Data quality checks for input issues that distort the rankings without failing any job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from staylens.functions.text import remove_commas, street_key
from staylens.operators.cleaning import IS_COMPLETE_LISTING
from staylens.operators.components import connected_components
from staylens.operators.joins import HotKeys
from staylens.operators.nights import partition_nights_by_listing
from staylens.plans.tables import Tables
from staylens.workspace import checkpoint_with_metrics

_MALFORMED_PRICE_COUNT = r"count_if(price NOT RLIKE r'\A[$][0-9][0-9,]*[.][0-9]{2}\z')"


def _invalid_flag_count_sql(column: str) -> str:
    return f"count_if(({column} IN ('t', 'f')) IS NOT TRUE)"


def _build_check_report(
    df: DataFrame, table: str, row_count_sql: str, **checks: str
) -> DataFrame:
    """Return one row per check, given SQL aggregates for the total and failed row counts."""
    check_exprs = (f"coalesce({sql}, 0) AS {name}" for name, sql in checks.items())
    return (
        df.selectExpr(f"coalesce({row_count_sql}, 0) AS row_count", *check_exprs)
        .unpivot("row_count", list(checks), "check_name", "failed_rows")
        .selectExpr(
            f"'{table}' AS table_name", "check_name", "row_count", "failed_rows"
        )
    )


def check_inputs(
    raw_listings: DataFrame, raw_calendar: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count failed rows per table and check, scanning the calendar and reviews only once."""
    listing_ids = raw_listings.selectExpr(
        "id AS listing_id", "true AS known"
    ).distinct()
    orphan_count_sql = (
        "sum(rows) FILTER (WHERE listing_id IS NOT NULL AND known IS NULL)"
    )
    listing_checks = _build_check_report(
        raw_listings,
        "listings",
        "count(*)",
        repeated_key="count(*) - count(DISTINCT id)",
        missing_required=f"count_if(NOT ({IS_COMPLETE_LISTING}))",
        odd_flag=_invalid_flag_count_sql("host_is_superhost"),
        odd_price=_MALFORMED_PRICE_COUNT,
    )
    calendar_checks = _build_check_report(
        _count_calendar_errors(raw_calendar).join(listing_ids, "listing_id", "left"),
        "calendar",
        "sum(rows)",
        null_key="sum(rows) FILTER (WHERE listing_id IS NULL OR block IS NULL)",
        repeated_key="sum(rows - nights) FILTER (WHERE listing_id IS NOT NULL)",
        unknown_listing=orphan_count_sql,
        odd_flag="sum(odd_flags)",
        odd_price="sum(odd_prices)",
    )
    review_counts = reviews.groupBy("listing_id").agg(
        expr("count(*) AS rows"),
        expr("count(DISTINCT id) AS reviews"),
        expr("count(comments) AS comments"),
    )
    review_checks = _build_check_report(
        review_counts.join(listing_ids, "listing_id", "left"),
        "reviews",
        "sum(rows)",
        null_key="sum(rows) FILTER (WHERE listing_id IS NULL)",
        repeated_key="sum(rows - reviews)",
        unknown_listing=orphan_count_sql,
        null_comment="sum(rows - comments)",
    )
    return listing_checks.unionByName(calendar_checks).unionByName(review_checks)


def _count_calendar_errors(raw_calendar: DataFrame) -> DataFrame:
    """Aggregate counts per listing and 64-day block, so distinct nights fit in a 64-bit mask."""
    return raw_calendar.groupBy(
        "listing_id", expr("shiftright(unix_date(stay_date), 6) AS block")
    ).agg(
        expr("count(*) AS rows"),
        expr("bit_count(bit_or(shiftleft(1L, unix_date(stay_date) & 63))) AS nights"),
        expr(f"{_invalid_flag_count_sql('available')} AS odd_flags"),
        expr(f"{_MALFORMED_PRICE_COUNT} AS odd_prices"),
    )


def explain_exclusions(
    raw_listings: DataFrame, calendar: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return every unranked listing id found in any input, with its first exclusion reason."""

    def count_rows_per_listing(df: DataFrame, count_col: str) -> DataFrame:
        valid_rows = df.filter("listing_id IS NOT NULL")
        return valid_rows.groupBy("listing_id").agg(expr(f"count(*) AS {count_col}"))

    listing_flags = raw_listings.selectExpr(
        "id AS listing_id",
        "space IS NULL AS no_space",
        "property_type IS NULL AS no_type",
    ).dropDuplicates(["listing_id"])
    return (
        listing_flags.unionByName(
            count_rows_per_listing(calendar, "calendar_rows"), allowMissingColumns=True
        )
        .unionByName(
            count_rows_per_listing(reviews, "review_rows"), allowMissingColumns=True
        )
        .groupBy("listing_id")
        .agg(
            expr(
                """CASE WHEN max(no_space) IS NULL THEN 'not_listed'
                        WHEN max(no_space) THEN 'no_space'
                        WHEN max(no_type) THEN 'no_property_type'
                        WHEN max(review_rows) IS NULL THEN 'no_reviews'
                        WHEN max(calendar_rows) IS NULL THEN 'no_calendar' END AS reason"""
            ),
            expr("coalesce(max(calendar_rows), 0) AS calendar_rows"),
            expr("coalesce(max(review_rows), 0) AS review_rows"),
        )
        .filter("reason IS NOT NULL")
    )


def audit_calendars(calendar: DataFrame) -> DataFrame:
    """Summarize calendar gaps, duplicate nights and availability conflicts per listing."""
    previous_date_sql = (
        "lag(stay_date) OVER (PARTITION BY listing_id ORDER BY stay_date)"
    )
    nights = partition_nights_by_listing(calendar).selectExpr(
        "*", f"datediff(stay_date, {previous_date_sql}) - 1L AS gap"
    )
    undated = calendar.filter(
        "listing_id IS NOT NULL AND stay_date IS NULL"
    ).selectExpr("listing_id", "1L AS row_count")
    return (
        nights.unionByName(undated, allowMissingColumns=True)
        .groupBy("listing_id")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("count_if(stay_date IS NULL) AS undated_rows"),
            expr("count(stay_date) AS night_count"),
            expr("min(stay_date) AS first_night"),
            expr("max(stay_date) AS last_night"),
            expr("coalesce(sum(gap), 0) AS missing_nights"),
            expr("coalesce(max(gap), 0) AS longest_gap"),
            expr("count_if(row_count > 1) AS repeated_nights"),
            expr("count_if(booked AND seen_open) AS conflicting_nights"),
        )
    )


def group_street_spellings(raw_listings: DataFrame) -> DataFrame:
    """Return the number of spellings and the most common one for each normalized street."""
    streets = (
        raw_listings.select("id", "street").filter("street IS NOT NULL").distinct()
    )
    return (
        streets.groupBy(
            street_key("street").alias("street_key"),
            remove_commas("street").alias("spelling"),
        )
        .count()
        .groupBy("street_key")
        .agg(
            expr("sum(count) AS listing_count"),
            expr("count(*) AS spelling_count"),
            expr("min_by(spelling, struct(-count, spelling)) AS usual_spelling"),
            expr("max(count) AS usual_count"),
        )
        .filter("street_key <> ''")
    )


def cluster_listings_by_home(raw_listings: DataFrame) -> DataFrame:
    """Cluster listings by home, returning each listing's cluster id (its lowest id) and size.

    A home is a connected component of listings that share a photo or permit number. Permits
    without a digit are ignored as placeholders. Each listing is linked only to the lowest id with
    the same photo or permit, so a widely used stock photo adds O(n) edges rather than O(n^2).
    """
    listings, metrics = checkpoint_with_metrics(
        raw_listings.selectExpr(
            "id",
            "nullif(picture_url, '') AS photo",
            "CASE WHEN license RLIKE '[0-9]' THEN license END AS permit",
        ).distinct(),
        marks="count(photo) + count(permit)",
    )
    match_keys = listings.unpivot("id", ["photo", "permit"], "kind", "mark").filter(
        "mark IS NOT NULL"
    )
    edges = HotKeys.find(match_keys, ["kind", "mark"], metrics["marks"]).with_totals(
        match_keys, first_id="min(id)"
    )
    roots = connected_components(edges, "id", "first_id")
    members = roots.unionByName(roots.selectExpr("root AS node", "root").distinct())
    members_with_size = HotKeys.find(members, ["root"]).with_totals(
        members, size="count(*)"
    )
    return listings.join(members_with_size, expr("id = node"), "left").selectExpr(
        "id", "coalesce(root, id) AS home_id", "coalesce(size, 1) AS listing_count"
    )


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys, orphan rows and malformed values in the three input tables."""
    tables = Tables(spark, data_dir)
    return check_inputs(tables.raw_listings, tables.raw("calendar"), tables.reviews)


def ranking_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listings excluded from the street rankings, with reasons and affected row counts."""
    tables = Tables(spark, data_dir)
    return explain_exclusions(tables.raw_listings, tables.calendar, tables.reviews)


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gaps, duplicates and conflicts that distort each listing's booked days."""
    return audit_calendars(Tables(spark, data_dir).calendar)


def street_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spelling variants per street to show where the rankings split one street."""
    return group_street_spellings(Tables(spark, data_dir).raw_listings)


def relisted_home_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group relistings of the same home, which can otherwise rank several times on a street."""
    return cluster_listings_by_home(Tables(spark, data_dir).raw_listings)
