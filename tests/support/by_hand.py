"""Pure-Python reference implementations used to verify Spark job output."""

import re

from tests.support.tables import LEXICON


def distinct(rows: list[dict], key: str = "id") -> list[dict]:
    return list({row[key]: row for row in rows}.values())


def price(text: str | None) -> int | None:
    digits = re.sub("[^0-9]", "", text or "")
    return int(digits) if digits and int(digits) < 2**31 else None


def score(text: str | None) -> int:
    words = re.findall("[a-z']+", (text or "").lower())
    return sum(
        LEXICON.get(word, 0)
        * (-1 if re.fullmatch("not|no|never|.*n't", prev_word) else 1)
        for prev_word, word in zip(["", *words], words)
    )


def sort_by_scrape_order(updates: list[dict]) -> list[dict]:
    return sorted(updates, key=lambda row: (row["scraped_at"], row["update_id"]))


def get_latest_nights(calendar: list[dict], updates: list[dict]) -> list[tuple]:
    """Return the latest (listing_id, stay_date, available, price, update_id) for each night."""
    nights = {}
    for row in calendar:
        key = row.get("listing_id"), row.get("stay_date")
        is_available, min_price, _ = nights.get(key, (True, None, None))
        prices = [
            amount
            for amount in (min_price, price(row.get("price")))
            if amount is not None
        ]
        nights[key] = (
            is_available and row.get("available") == "t",
            min(prices, default=None),
            None,
        )
    for row in sort_by_scrape_order(updates):
        key = row["listing_id"], row["stay_date"]
        nights[key] = row["available"] == "t", price(row["price"]), row["update_id"]
    return [(*key, *state) for key, state in nights.items() if None not in key]


def read_records(text):
    """Parse TSV text character by character and return the fields of each record."""
    text = (text or "").removeprefix("\ufeff")
    records = []
    fields = []
    pos = 0
    while pos <= len(text):
        start, chars = pos, []
        if text.startswith('"', pos):
            pos += 1
            while pos < len(text) and (text[pos] != '"' or text.startswith('""', pos)):
                chars.append(text[pos])
                pos += 2 if text[pos] == '"' else 1
            pos = min(pos + 1, len(text))
        while pos < len(text) and not text.startswith(("\t", "\n", "\r\n"), pos):
            chars.append(text[pos])
            pos += 1
        fields.append("".join(chars) or None)
        if not text.startswith("\t", pos):
            if len(fields) > 1 or pos > start:
                records.append(fields)
            fields = []
        pos += 2 if text.startswith("\r\n", pos) else 1
    return records
