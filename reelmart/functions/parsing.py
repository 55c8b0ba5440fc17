"""Parsers for the video API's string formats. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when

_COUNT_PATTERN = r"\A\d{1,18}\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z\z"
)
_DURATION_PATTERN = (
    r"\AP(\d{1,6}W)?(\d{1,6}D)?(T(\d{1,6}H)?(\d{1,6}M)?(\d{1,6}S)?)?(?<=[WDHMS])\z"
)
# Duration unit -> (seconds per unit, delimiters that can precede its digits).
_DURATION_UNITS = {
    "W": (604_800, "P"),
    "D": (86_400, "PW"),
    "H": (3_600, "T"),
    "M": (60, "TH"),
    "S": (1, "THM"),
}


def parse_count(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint."""
    return when(text.rlike(_COUNT_PATTERN), text.try_cast("bigint"))


def parse_time(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DDThh:mm:ss[.ffffff]Z`` string as a timestamp."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_seconds(text: Column) -> Column:
    """Parse an ISO 8601 duration such as ``PT1H2M3S`` into seconds.

    Years and months have no fixed length, so they are treated as malformed, as are fractions.
    """

    def parse_unit(unit: str, delimiters: str) -> Column:
        # Splitting on delimiters is three times as fast as one regex per unit.
        digits = substring_index(text, unit, 1)
        for delimiter in delimiters:
            digits = substring_index(digits, delimiter, -1)
        return when(text.contains(unit), digits.try_cast("bigint")).otherwise(0)

    seconds = sum(
        parse_unit(unit, delimiters) * unit_seconds
        for unit, (unit_seconds, delimiters) in _DURATION_UNITS.items()
    )
    return when(text.rlike(_DURATION_PATTERN), seconds)
