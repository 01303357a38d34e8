"""Regex helpers for extracting words, hashtags and links from text."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
)

VIDEO_LINK_PREFIX = "https://video.example/v/"


def first_match(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first regex match. No match returns null, not an empty string."""
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def words(text: Column) -> Column:
    """Tokenize text into lowercase sequences of Unicode letters and digits."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{Nd}]+"), 0)


def hashtags(text: Column) -> Column:
    """Extract the distinct hashtags, lowercased and without the leading '#'."""
    tags = regexp_extract_all(text, lit(r"#([\p{L}\p{Nd}_]+)"), 1)
    return array_distinct(transform(tags, lambda tag: lower(tag)))


def linked_videos(text: Column, prefix: str = VIDEO_LINK_PREFIX) -> Column:
    """Extract the distinct video ids from links in the text."""
    # Capture the id in a lookahead so that a link directly following another is still matched.
    pattern = re.escape(prefix) + "(?=([A-Za-z0-9_-]+))"
    return array_distinct(regexp_extract_all(text, lit(pattern), 1))


def clean_post_text(text: Column) -> Column:
    """Replace a post's repost marker, URLs, @mentions and HTML entities with spaces."""
    return regexp_replace(
        text, r"\ART(?= @)|https?://\S+|@\w+|&(?:[a-z]+|#[0-9]+);", " "
    )
