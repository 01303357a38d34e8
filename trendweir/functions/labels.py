"""Dictionary lookups and defaults."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at

# The video platform's category ids and their labels. Ids 23 and 34 share a label.
CATEGORY_LABELS = {
    "1": "Film & Animation",
    "2": "Autos & Vehicles",
    "10": "Music",
    "15": "Pets & Animals",
    "17": "Sports",
    "18": "Short Movies",
    "19": "Travel & Events",
    "20": "Gaming",
    "21": "Videoblogging",
    "22": "People & Blogs",
    "23": "Comedy",
    "24": "Entertainment",
    "25": "News & Politics",
    "26": "Howto & Style",
    "27": "Education",
    "28": "Science & Technology",
    "29": "Nonprofits & Activism",
    "30": "Movies",
    "31": "Anime/Animation",
    "32": "Action/Adventure",
    "33": "Classics",
    "34": "Comedy",
    "35": "Documentary",
    "36": "Drama",
    "37": "Family",
    "38": "Foreign",
    "39": "Horror",
    "40": "Sci-Fi/Fantasy",
    "41": "Thriller",
    "42": "Shorts",
    "43": "Shows",
    "44": "Trailers",
}

# Placeholder used in video records when the author has hidden a counter.
HIDDEN_COUNTER = "N/A"


def lookup(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up a key in a small constant mapping without a join. Missing keys return null."""
    literal_map = create_map(
        *(lit(item) for entry in mapping.items() for item in entry)
    )
    return try_element_at(literal_map, key)


def category_label(category_id: Column) -> Column:
    """Return the label for a category id. Ids match as exact strings, so '010' returns null."""
    return lookup(category_id, CATEGORY_LABELS)


def fill_null(value: Column, default: object) -> Column:
    """Replace nulls with a constant default."""
    return coalesce(value, lit(default))
