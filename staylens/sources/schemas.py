"""Schemas of the raw input tables, as scraped and before any cleaning."""

SCHEMAS: dict[str, dict[str, str]] = {
    "listings": {
        "id": "bigint",
        "name": "string",
        "summary": "string",
        "space": "string",
        "description": "string",
        "picture_url": "string",
        "host_id": "bigint",
        "host_about": "string",
        "host_response_time": "string",
        "host_response_rate": "string",
        "host_is_superhost": "string",
        "street": "string",
        "neighbourhood": "string",
        "city": "string",
        "market": "string",
        "country": "string",
        "property_type": "string",
        "room_type": "string",
        "accommodates": "int",
        "amenities": "string",
        "price": "string",
        "review_scores_rating": "int",
        "review_scores_cleanliness": "int",
        "license": "string",
        "last_scraped": "date",
    },
    "calendar": {
        "listing_id": "bigint",
        "stay_date": "date",
        "available": "string",
        "price": "string",
    },
    "reviews": {
        "id": "bigint",
        "listing_id": "bigint",
        "review_date": "date",
        "reviewer_id": "bigint",
        "comments": "string",
        "received_at": "timestamp_ntz",
    },
    "listing_updates": {
        "update_id": "bigint",
        "listing_id": "bigint",
        "delisted": "boolean",
        "name": "string",
        "space": "string",
        "host_id": "bigint",
        "host_response_time": "string",
        "host_response_rate": "string",
        "host_is_superhost": "string",
        "street": "string",
        "property_type": "string",
        "price": "string",
        "scraped_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "calendar_updates": {
        "update_id": "bigint",
        "listing_id": "bigint",
        "stay_date": "date",
        "available": "string",
        "price": "string",
        "scraped_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "export_files": {
        "file_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "file_text": "string",
    },
    "review_labels": {"review_id": "bigint", "sentiment": "string"},
    "lexicon": {"word": "string", "weight": "int"},
    "topic_terms": {"term": "string", "topic": "string"},
}

# The three tables that arrive as tab-separated files.
FEEDS = ("listings", "calendar", "reviews")


def get_schema_ddl(table: str) -> str:
    """Return an input table's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[table].items()
    )
