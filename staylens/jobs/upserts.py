"""Listings and calendar tables that are upserted from incoming scrapes.

Each row records its source scrape and is only replaced by a later one. Batches can therefore be
split, reordered or replayed without changing the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from staylens.operators.cleaning import clean_calendar
from staylens.operators.nights import (
    BLOCK_KEYS,
    HAS_NIGHT_KEYS,
    NIGHT_KEYS,
    count_nights,
    keep_latest_nights,
    pack_calendar_nights,
    pack_states,
    to_single_night_blocks,
    unpack_calendar_nights,
    subtract_nights,
)
from staylens.operators.ordering import top_k_per_group
from staylens.operators.rows import cached
from staylens.plans.changes import (
    NULL_SCRAPE_COLUMNS,
    SCRAPE_ORDER,
    SCRAPED_COLUMNS,
    build_initial_states,
    build_update_states,
    filter_active_listings,
)
from staylens.sources.keyed_table import DEFAULT_BUCKETS, KeyedTable, hash_buckets
from staylens.sources.schemas import SCHEMAS


def _get_latest_scrapes(rows: DataFrame, keys: list[str]) -> DataFrame:
    newest_first = [f"{name} DESC" for name in SCRAPE_ORDER]
    return top_k_per_group(rows, keys, newest_first, 1).drop("position")


def _upsert_latest(table: KeyedTable, scrapes: DataFrame) -> None:
    """Upsert the latest scrape per key, unless the table already has the same or a later version.

    ``scrapes`` is read once. Only the key and version columns of existing rows are read, and only
    from the affected buckets.
    """
    if not table.exists():
        table.upsert(scrapes)
        return
    version = f"struct({', '.join(SCRAPE_ORDER)})"
    stale_conditions = [
        *(f"{key} = stored_{key}" for key in table.keys),
        f"{version} <= stored",
    ]
    with cached(_get_latest_scrapes(scrapes, table.keys)) as latest:
        existing = (
            table.versions(near=latest)
            .filter("update_id IS NOT NULL")
            .selectExpr(
                *(f"{key} AS stored_{key}" for key in table.keys),
                f"{version} AS stored",
            )
        )
        newer = latest.join(existing, expr(" AND ".join(stale_conditions)), "left_anti")
        table.upsert(newer, is_combined=True)


class ListingsTable:
    """Raw listings. Delisting leaves a tombstone so that a late-arriving scrape cannot undo it."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS):
        types = SCHEMAS["listing_updates"]
        columns = [
            f"{name} {types[name]}"
            for name in (*SCRAPED_COLUMNS, *SCRAPE_ORDER, "delisted")
        ]
        schema = ", ".join(["id bigint", *columns])
        partitioning = hash_buckets("id", buckets)
        self._states = KeyedTable(
            spark, path, schema, ["id"], partitioning, _get_latest_scrapes
        )

    def fill(self, raw_listings: DataFrame) -> None:
        """Load the initial listings. Listings already in the table are left unchanged."""
        initial_states = build_initial_states(raw_listings).dropDuplicates(["id"])
        self._states.upsert(
            initial_states.join(self._states.versions(), "id", "left_anti")
        )

    def merge(self, listing_updates: DataFrame) -> None:
        """Apply one batch of scrapes: insert, update and delist."""
        _upsert_latest(self._states, build_update_states(listing_updates))

    def read(self) -> DataFrame:
        """Return the current listings, each with the ``update_id`` that last modified it."""
        return filter_active_listings(self._states.read())

    def read_brief(self) -> DataFrame:
        """Like :meth:`read`, but blank out the long ``space`` text to avoid shuffling it."""
        states = self._states.versions().withColumn("space", expr("left(space, 0)"))
        needs_dedup = self._states.revision() > 1
        return filter_active_listings(
            _get_latest_scrapes(states, ["id"]) if needs_dedup else states
        )


class CalendarTable:
    """Calendar with one current row per listing and night.

    The initial nights are written once, as immutable blocks. Scraped nights are stored separately
    and override them (merge-on-read). Both are bucketed by listing.
    """

    _SCHEMA = (
        "listing_id bigint, stay_date date, available boolean, price int, "
        "update_id bigint, scraped_at timestamp_ntz"
    )
    _BLOCKS = (
        "listing_id bigint, block_start date, open_slots int, booked_slots int, "
        "slot_prices array<int>"
    )

    def __init__(self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS):
        partitioning = hash_buckets("listing_id", buckets)
        self._starting = KeyedTable(
            spark, f"{path}/starting", self._BLOCKS, BLOCK_KEYS, partitioning
        )
        self._scraped = KeyedTable(
            spark,
            f"{path}/scraped",
            self._SCHEMA,
            NIGHT_KEYS,
            partitioning,
            _get_latest_scrapes,
        )

    def fill(self, calendar: DataFrame) -> None:
        """Load the cleaned initial calendar. Does nothing if it is already loaded."""
        if not self._starting.exists():
            self._starting.upsert(pack_calendar_nights(calendar))

    def merge(self, calendar_updates: DataFrame) -> None:
        """Upsert one batch of scraped nights."""
        nights = clean_calendar(calendar_updates).filter(HAS_NIGHT_KEYS)
        _upsert_latest(
            self._scraped,
            nights.select(*NIGHT_KEYS, "available", "price", *SCRAPE_ORDER),
        )

    def read(self) -> DataFrame:
        """Return the current nights, each with the ``update_id`` that last modified it."""
        scraped = self._scraped.read()
        unchanged = unpack_calendar_nights(
            subtract_nights(self._starting.read(), pack_states(scraped))
        )
        return scraped.unionByName(
            unchanged.selectExpr(
                *NIGHT_KEYS, "NOT booked AS available", "price", *NULL_SCRAPE_COLUMNS
            )
        ).drop("scraped_at")

    def count_nights(self, listing_ids: DataFrame | None = None) -> DataFrame:
        """Return current ``night_count`` and ``booked_nights`` for all or the given listings."""
        blocks = self._starting.read(listing_ids).drop("slot_prices")
        has_scrapes = self._scraped.exists()
        if has_scrapes:
            scraped = to_single_night_blocks(
                self._scraped.versions(listing_ids), *SCRAPE_ORDER
            )
            blocks = blocks.unionByName(scraped, allowMissingColumns=True)
        if listing_ids is not None:
            blocks = blocks.join(listing_ids, "listing_id", "left_semi")
        return count_nights(
            keep_latest_nights(blocks, SCRAPE_ORDER) if has_scrapes else blocks
        )

    def revision(self) -> int:
        """Return the number of merges that have changed the table."""
        return self._scraped.revision()

    def scraped_since(self, revision: int) -> DataFrame:
        """Return the scraped nights written after ``revision``. May also include older rows."""
        return self._scraped.written_since(revision)
