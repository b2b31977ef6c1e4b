"""Deduplicate a calendar with repeated and conflicting rows to one row per listing and night.

The calendar is by far the largest table and nearly every row is a distinct night, so grouping by
night would shuffle all of it. Instead, rows are packed into blocks of consecutive nights, which
are partially aggregated map-side and unpacked after the shuffle. Spark prunes the block columns
that a query does not use.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

NIGHT_KEYS = ("listing_id", "stay_date")
BLOCK_KEYS = ("listing_id", "block_start")
HAS_NIGHT_KEYS = "listing_id IS NOT NULL AND stay_date IS NOT NULL"
NIGHTS_PER_BLOCK = 16

_SLOT_EXPR = f"pmod(unix_date(stay_date), {NIGHTS_PER_BLOCK})"
_BLOCK_POSITION_EXPRS = (
    f"{_SLOT_EXPR} AS slot",
    f"date_sub(stay_date, {_SLOT_EXPR}) AS block_start",
)


def pack_states(calendar: DataFrame, *extra_aggs: str) -> DataFrame:
    """Pack a cleaned calendar into one row per listing and block, dropping rows with null keys.

    Bit i of ``open_slots`` and ``booked_slots`` is set if any row has that state for the night
    i days after ``block_start``. ``extra_aggs`` are additional SQL aggregates per block.
    """
    return (
        calendar.filter(HAS_NIGHT_KEYS)
        .selectExpr("*", *_BLOCK_POSITION_EXPRS)
        .groupBy(*BLOCK_KEYS)
        .agg(
            expr("bit_or(shiftleft(int(available), slot)) AS open_slots"),
            expr("bit_or(shiftleft(int(NOT available), slot)) AS booked_slots"),
            *map(expr, extra_aggs),
        )
    )


def pack_calendar_nights(calendar: DataFrame) -> DataFrame:
    """Pack a calendar with :func:`pack_states`, adding each night's minimum price and row count."""

    def aggregate_per_slot(agg_sql: str) -> str:
        slot_exprs = (
            f"{agg_sql} FILTER (WHERE slot = {slot})"
            for slot in range(NIGHTS_PER_BLOCK)
        )
        return f"array({', '.join(slot_exprs)})"

    return pack_states(
        calendar,
        f"{aggregate_per_slot('min(price)')} AS slot_prices",
        f"{aggregate_per_slot('count(*)')} AS slot_rows",
    )


def unpack_calendar_nights(blocks: DataFrame) -> DataFrame:
    """Explode blocks from :func:`pack_calendar_nights` into one row per listing and night.

    A night is ``booked`` if any source row is booked, and ``seen_open`` if any is available.
    ``price`` is the minimum across its source rows. Their ``row_count`` is included only if the
    blocks have a ``slot_rows`` column.
    """
    row_count_exprs = (
        ["slot_rows[slot] AS row_count"] if "slot_rows" in blocks.columns else []
    )
    return (
        blocks.selectExpr("*", f"explode(sequence(0, {NIGHTS_PER_BLOCK - 1})) AS slot")
        .filter("getbit(open_slots | booked_slots, slot) = 1")
        .selectExpr(
            "listing_id",
            "date_add(block_start, slot) AS stay_date",
            "getbit(booked_slots, slot) = 1 AS booked",
            "getbit(open_slots, slot) = 1 AS seen_open",
            "slot_prices[slot] AS price",
            *row_count_exprs,
        )
    )


def partition_nights_by_listing(calendar: DataFrame) -> DataFrame:
    """Return deduplicated nights, partitioned by listing.

    Per-listing windows and aggregates need no further shuffle. Each listing has at most one row
    per date regardless of its input row count, so groups stay small.
    """
    return unpack_calendar_nights(
        pack_calendar_nights(calendar).repartition("listing_id")
    )


def subtract_nights(blocks: DataFrame, other_blocks: DataFrame) -> DataFrame:
    """Remove from ``blocks`` every night that is present in ``other_blocks``."""
    exclusion_masks = other_blocks.selectExpr(
        *BLOCK_KEYS, "open_slots | booked_slots AS taken"
    )
    return _clear_superseded_nights(
        blocks.join(exclusion_masks, list(BLOCK_KEYS), "left")
    )


def to_single_night_blocks(nights: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert each row to a single-night block without a shuffle, keeping ``extra_cols``."""
    return nights.selectExpr("*", *_BLOCK_POSITION_EXPRS).selectExpr(
        *BLOCK_KEYS,
        "shiftleft(int(available), slot) AS open_slots",
        "shiftleft(int(NOT available), slot) AS booked_slots",
        *extra_cols,
    )


def keep_latest_nights(blocks: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep each night only in the latest block that has it, by ``order_by``; nulls are oldest."""
    descending_order = ", ".join(f"{name} DESC" for name in order_by)
    superseded_mask_sql = (
        f"bit_or(open_slots | booked_slots) OVER (PARTITION BY {', '.join(BLOCK_KEYS)} "
        f"ORDER BY {descending_order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS taken"
    )
    return _clear_superseded_nights(blocks.selectExpr("*", superseded_mask_sql))


def _clear_superseded_nights(blocks: DataFrame) -> DataFrame:
    cleared_masks = {
        mask_col: expr(f"{mask_col} & ~coalesce(taken, 0)")
        for mask_col in ("open_slots", "booked_slots")
    }
    return blocks.withColumns(cleared_masks).drop("taken")


def count_nights(blocks: DataFrame) -> DataFrame:
    """Compute ``night_count`` and ``booked_nights`` per listing without unpacking the blocks."""
    return blocks.groupBy("listing_id").agg(
        expr("sum(bit_count(open_slots | booked_slots)) AS night_count"),
        expr("sum(bit_count(booked_slots)) AS booked_nights"),
    )


def with_calendar_state(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add a ``booked`` flag for each row's night; null if the night is not in the calendar."""
    return (
        df.selectExpr("*", *_BLOCK_POSITION_EXPRS)
        .join(pack_states(calendar), list(BLOCK_KEYS), "left")
        .selectExpr(
            *df.columns,
            "CASE WHEN getbit(booked_slots, slot) = 1 THEN true "
            "WHEN getbit(open_slots, slot) = 1 THEN false END AS booked",
        )
    )
