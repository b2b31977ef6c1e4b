"""Column expressions for scoring host responsiveness."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    try_element_at,
    try_multiply,
)

from staylens.functions.sql_text import ColumnOrName
from staylens.functions.text import remove_commas

# Maps the site's response time labels to numeric grades.
RESPONSE_GRADES = {
    "within an hour": 4,
    "within a few hours": 3,
    "within a day": 2,
    "a few days or more": 1,
}


def response_grade(response_time: ColumnOrName = "host_response_time") -> Column:
    """Grade response time from 4 (fastest) to 1 (slowest), or 0 for null or unknown labels."""
    grades = create_map(
        *(lit(item) for pair in RESPONSE_GRADES.items() for item in pair)
    )
    return coalesce(try_element_at(grades, remove_commas(response_time)), lit(0))


def response_score(
    response_time: ColumnOrName = "host_response_time",
    response_rate: ColumnOrName = "host_response_rate",
) -> Column:
    """Return the grade times the parsed rate (normally 0 to 400), or null if the rate is null."""
    return try_multiply(response_grade(response_time), response_rate)
