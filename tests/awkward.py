"""A small archive of edge cases: ties, boundary values, nulls, duplicates and one hot key.

All text, including the malformed messages and files, is synthetic test data.
"""

import json
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support import create_arrow_table, timestamp_at
from trendweir.sources.archive import TABLES

VIDEOS = ["hot"] * 20 + [f"v{i}" for i in range(36)] + ["V1", "v1 ", "", None]
AUTHORS = ["Big"] * 5 + ["big", "Big ", "", "Ünï", "😀", "￮", "a,b", None]
TITLES = [
    "Red fox jumps",
    "red FOX: sleeps!",
    'say "hi"\\',
    "two\nlines\r\nhere",
    " Привет мир 42 ",
    "猫 😀 x_y",
    "",
    None,
]
COUNTERS = (
    ["0", "5", "999", "1000", "10000", "123456", "1000000000", "2147483647"] * 5
    + [
        "2147483648",
        "999999999999",
        "1000000000000000",
        "9" * 25,
        "007",
        " 12 ",
        "12\n",
        "+3",
    ]
    + ["12.7", "-1", "2e3", "1d", "NaN", "1,204", "3.4K", "١٢", "N/A", "", None]
)
NUMBERS = [0, 5, 999, 1000, 123456] * 4 + [-1, 2**31, 10**15, None]
CATEGORIES = ["10"] * 6 + ["23", "34", "20", "99", "010", "10 ", "", None]
PUBLISHED = [
    "2025-03-02T00:00:00Z",
    "2025-03-01T23:59:59.999Z",
    "2025-03-03T06:00:00Z",
] * 3 + [
    "2025-02-30T00:00:00Z",
    "2025-03-01T24:00:00Z",
    "2031-01-01T00:00:00Z",
    "2025-03-01",
    "",
    None,
]
TERMS = ["cats"] * 3 + ["Cats", "dogs", "😀", "￮", ""]
POST_TEXTS = [
    "Love it #Fun #fun #ÉTÉ_25",
    "RT @someone: #fun https://video.example/v/hot?t=1 https://video.example/v/hot",
    "rt @x not good\n#a#b # https://video.example/v/v1, https://video.example/v/never-seen",
    "plain &amp; simple 😂",
    "",
    None,
]
COUNTRIES = ["Bigland"] * 6 + ["bigland", "Bigland ", "Isle", "Isle", "", None]
LOCATIONS = ["Capital"] * 8 + ["Old Town", "Bay, North", "", None]
AREA_STRINGS = [
    f"{area} m²" for area in (40, 50, 51, 60, 70, 80, 100, 101, 120, 200, 201)
] * 2 + [
    "100.9 m²",
    "85,5 m²",
    "1 200 m²",
    "1\N{NO-BREAK SPACE}200,5 m²",
    "1 2000 m²",
    "1300 FT²",
    "80-100 m²",
    "0 m²",
    "١٢٠ m²",
    "on request",
    "",
    None,
]
EDGE_CASE_PRICES = [0.0, -0.0, 1.0, -1.0, 1e9, None]
YEARS = [1950.0, 1987.0, 1999.9, 2000.0, 2021.0] * 2 + [
    1800.0,
    2030.9,
    1799.9,
    0.0,
    20222.0,
    3e10,
]


def write_archive(output_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write the given records as a Parquet archive. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return output_dir


class EdgeCaseGenerator(Random):
    """Generates the tables from a seed. Timestamps cluster at six-hour intervals."""

    def tables(self) -> dict[str, list[dict]]:
        return {
            "videos_raw": self.batches(self.video),
            "trending_raw": self.batches(self.chart_entry),
            "video_messages": self.messages(self.video),
            "trending_messages": self.messages(self.chart_entry),
            "search_responses": self.responses("items", self.hit),
            "video_responses": [
                response | {"run_id": self.choice([0, self.randrange(50)])}
                for response in self.responses("items", self.item)
            ],
            "trending_responses": self.responses("items", self.item),
            "post_responses": self.responses("data", self.post),
            "collector_files": [self.collector_file(file_id) for file_id in range(60)],
            "listings_raw": [self.listing(listing_id) for listing_id in range(400)],
        }

    def time(self):
        return timestamp_at(
            6 * self.randrange(-4, 40), microseconds=self.choice([0, 0, 0, 1, -1])
        )

    def sometimes(self, value):
        return value if self.random() < 0.9 else None

    def video(self) -> dict:
        video_id = self.choice(VIDEOS)
        default_author = (
            f"owner of {video_id}" if self.random() < 0.9 else self.choice(AUTHORS)
        )
        return {
            "video_id": video_id,
            "title": self.choice([TITLES[0], self.choice(TITLES)]),
            "author": (
                self.choice(AUTHORS)
                if video_id in ("hot", "v2", "v3")
                else default_author
            ),
            **{name: self.choice(COUNTERS) for name in ("views", "likes", "comments")},
        }

    def chart_entry(self) -> dict:
        return {
            "video_id": self.choice(VIDEOS),
            "title": self.choice(TITLES),
            "category": self.choice(CATEGORIES),
            **{name: self.choice(NUMBERS) for name in ("views", "likes", "comments")},
            "published_date": self.choice(PUBLISHED),
        }

    def batches(self, record_factory) -> list[dict]:
        records = []
        for batch_id in range(90):
            fetched_at = self.time()
            metadata = {
                "batch_id": batch_id,
                "fetched_at": fetched_at,
                "landed_at": fetched_at
                + timedelta(hours=self.choice([0, 0, 1, 72, 200])),
                "chart_id": self.choice([1, 1, 2, 3]),
            }
            batch = [
                metadata | {"slot": slot + 1} | record_factory()
                for slot in range(self.randint(1, 12))
            ]
            records += batch * self.choice([1, 1, 1, 2])
        self.shuffle(records)
        return records

    def messages(self, record_factory) -> list[dict]:
        values = [self.damaged(record_factory()) for _ in range(300)]
        payloads = [None if value is None else value.encode() for value in values]
        payloads += [b"\xff\xfe", b'{"video_id": "\xff"}', *self.sample(payloads, 60)]
        return [
            {
                "message_id": n,
                "topic_partition": n % 3,
                "sent_at": self.time(),
                "value": payload,
            }
            for n, payload in enumerate(payloads)
        ]

    def damaged(self, value: dict | list, indent: int | None = None) -> str | None:
        text = json.dumps(value, ensure_ascii=self.random() < 0.5, indent=indent)
        malformed_variants = [
            None,
            "",
            "null",
            "{}",
            "[]",
            text[: len(text) // 2],
            f"[{text}]",
            f"{text} junk",
            text.replace('"title"', '"Title"'),
            text.replace('"likes"', '"extra": {"views": [1]}, "on": true, "likes"'),
            text.replace('"1000"', "1000").replace('"999"', "999.5"),
        ]
        return text if self.random() < 0.75 else self.choice(malformed_variants)

    def responses(self, column: str, element_factory) -> list[dict]:
        return [
            {
                "response_id": i,
                "run_id": i,
                "chart_id": i % 3,
                "fetched_at": self.time(),
                "search_term": self.choice(TERMS),
                column: self.sometimes(
                    [self.sometimes(element_factory()) for _ in range(i % 14)]
                ),
            }
            for i in range(45)
        ]

    def hit(self) -> dict:
        return {"id": self.sometimes({"videoId": self.choice(VIDEOS)})}

    def item(self) -> dict:
        snippet = {
            "title": self.choice(TITLES),
            "channelTitle": self.choice(AUTHORS),
            "categoryId": self.choice(CATEGORIES),
            "publishedAt": self.choice(PUBLISHED),
        }
        counters = {
            f"{name}Count": self.choice(COUNTERS)
            for name in ("view", "like", "comment")
        }
        return {
            "id": self.choice(VIDEOS),
            "snippet": self.sometimes(snippet),
            "statistics": self.sometimes(counters),
        }

    def post(self) -> dict:
        metrics = {
            "like_count": self.choice(NUMBERS),
            "retweet_count": self.choice(NUMBERS),
        }
        return {
            "created_at": self.sometimes(self.choice([timestamp_at(0), self.time()])),
            "text": self.choice(POST_TEXTS),
            "public_metrics": self.sometimes(metrics),
        }

    def printed_post(self) -> dict:
        valid_timestamps = ["2025-03-09 02:30:00", "2025-03-01 08:15:00"] * 3
        malformed_timestamps = [
            "2025-02-30 08:15:00",
            "2025-03-01T08:15:00",
            "2025-3-1 08:15:00",
            "",
            None,
        ]
        return {
            "created_at": self.choice(valid_timestamps + malformed_timestamps),
            "text": self.choice(POST_TEXTS),
            "likes": self.choice([*NUMBERS, "7", 1.5, 2**63]),
            "retweets": self.choice(NUMBERS),
        }

    def collector_file(self, file_id: int) -> dict:
        record_factories = {
            "videos": self.video,
            "trending": self.chart_entry,
            "posts": self.printed_post,
        }
        feed = self.choice(list(record_factories))
        malformed_elements = [
            3,
            None,
            [],
            '{"title": "in a string"}',
            {"views": "12", "likes": 1.5},
        ]
        elements = [
            (
                record_factories[feed]()
                if self.random() < 0.85
                else self.choice(malformed_elements)
            )
            for _ in range(file_id % 9)
        ]
        body = self.damaged(elements, indent=4 if feed == "posts" else None)
        return {
            "file_id": file_id,
            "feed": feed,
            "landed_at": self.time(),
            "body": body,
        }

    def listing(self, listing_id: int) -> dict:
        def choose_url(hot_key: str) -> str | None:
            return self.choice(
                [hot_key, "", None] + [f"link-{self.randrange(400)}"] * 17
            )

        prices = [float(self.randrange(2, 40) * 10_000)] * 40 + EDGE_CASE_PRICES
        country = self.choice(COUNTRIES)
        return {
            "listing_id": listing_id,
            "scraped_at": self.time(),
            "url": choose_url("hot url"),
            "image": choose_url("hot image"),
            "title": self.choice(TITLES),
            "country": country,
            "location": self.choice([*LOCATIONS, f"Village {listing_id % 20}"]),
            "apartment_rooms": self.choice([1, 2, 3, 0, -1, 500, None]),
            "apartment_total_area": self.choice(AREA_STRINGS),
            "price_in_usd": self.choice(
                prices + [float("nan"), float("inf")] * 4 * (not country)
            ),
            "building_construction_year": self.choice(
                [*YEARS, float("nan"), None, None, None]
            ),
        }
