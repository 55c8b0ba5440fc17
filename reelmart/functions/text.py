"""Column expressions for descriptions, tags and word tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    substring,
    transform,
    trim,
)

from reelmart.settings import DESCRIPTION_LENGTH

_WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def short_description(text: Column) -> Column:
    """Truncate a video description to the ``DESCRIPTION_LENGTH`` code points stored in staging."""
    return substring(text, 1, DESCRIPTION_LENGTH)


def clean_tag(text: Column | str) -> Column:
    """Trim and lowercase a tag."""
    return lower(trim(text))


def tag_set(tags: Column | str) -> Column:
    """Normalize, deduplicate and sort tags by code point, dropping null and empty ones."""
    normalized_tags = F.filter(transform(tags, clean_tag), lambda tag: tag != "")
    return sort_array(array_distinct(normalized_tags))


def flatten_tags(tags: Column | str) -> list[Column]:
    """Flatten a tag array into two columns: its size and its non-null tags joined by ``|``."""
    return [
        array_size(tags).alias("tag_count"),
        array_join(tags, "|").alias("tags_text"),
    ]


def words(*texts: Column | str) -> Column:
    """Tokenize strings or string arrays into lowercase runs of letters, marks and digits."""
    return regexp_extract_all(lower(concat_ws(" ", *texts)), lit(_WORD_PATTERN), 0)
