"""Small input tables covering ties, nulls, duplicates and boundary values.

All data, including the malformed response bodies, is synthetic.
"""

import json
import random
from datetime import date, timedelta

from tests.tables import channel_item, hit, utc, video_item

TOPICS = [
    "tea",
    "Tea",
    "tea ",
    "café",
    "café",
    "green tea",
    "чай",
    "",
    "!!",
    "tea, tea",
    "a/b",
]
RETIRED_TOPICS = ["retired", "gone"]
VIDEO_IDS = [f"v{n}" for n in range(60)] + ["V1", "", "v" * 255, "v" * 256]
CHANNEL_IDS = [f"c{n}" for n in range(9)] + ["C1", "", "tea", "c" * 255, "c" * 256]
TITLES = [
    "Green TEA",
    "green-tea café",
    "Чай 2",
    "café",
    "",
    " ",
    "🫖" * 255,
    "🫖" * 256,
]
LANGUAGES = [None, None, "en", "EN", "en-US", "ru", "", "zxx", "x" * 10, "x" * 11]
TAG_LISTS = [
    None,
    [],
    [None],
    ["", " "],
    ["a", "b", "c"],
    [" A", "b ", "c", "a", None],
    ["a", "b", "c", "d"],
    ["a", "b", "c", "d", "ЧАЙ"],
    ["tea", "a|b", "\tb"],
    [f"t{n}" for n in range(70)],
    [f"t{n}" for n in range(10, 80)],
]
COUNTS = [0, 1, 5, 5, 50, 999, 1000, 1001, 100_000, 3_000_000_000, -1]
RUN_STARTS = {
    1: "2024-02-25 23:59:59.999999",
    2: "2024-02-26 00:00:00",
    3: "2024-02-26 00:00:00",
    5: "2024-03-01 12:00:00.5",
    6: "2024-02-29 12:00:00",
    9: "2024-03-09 12:00:00.75",
}
TIMESTAMPS = [
    *RUN_STARTS.values(),
    "1969-12-31 23:59:59.5",
    "2023-12-31 23:59:59",
    "2024-01-01 00:00:00",
    "2024-01-07 23:59:59.9",
    "2024-01-08 00:00:00",
    "2024-03-01 11:59:59.25",
    "2024-03-01 12:00:00",
    "2024-03-09 11:59:59.999999",
    *["2024-03-09 12:00:00", "2024-03-10 06:00:00"] * 4,
]
FETCH_TIMES = [
    "12:00:00",
    "12:00:00",
    "12:14:59.999999",
    "12:15:00",
    "13:00:00",
    "13:00:00.000001",
]
BODIES_WITHOUT_ITEMS = [
    None,
    "",
    "null",
    "[]",
    '[{"items": []}]',
    "<html>bad gateway</html>",
    '{"items": [{"id": "v1"}',
    '{"items": []} trailing',
    '{"items": []}{"items": []}',
    '{"items": {}}',
    '{"items": ""}',
    '{"items": null}',
    '{"items": []}',
    '{"error": {"code": 403}}',
]
BAD_VALUES = {
    "publishedAt": ["2023-02-29T00:00:00Z", "2024-01-01T24:00:00Z", "2024-01-01", ""],
    "duration": ["P", "PT", "P1DT", "P1M", "PT1.5S", "PT1234567S", "PT1S\n"],
    "viewCount": ["", "-1", "1.0", " 1", "١", "1" * 19],
    "commentCount": ["off", ""],
    "subscriberCount": ["1K", "+1000"],
}
EXTRA_FIELDS = [
    1.5,
    True,
    None,
    "7",
    [{"a": 1}],
    {},
    {"a": {"b": {"c": {"d": {"e": {"F": 0}}}}}},
]


def generate_edge_case_tables(seed):
    """Generate all input tables as lists of row dictionaries, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    batch_ids = [*RUN_STARTS, 4]
    dates = [utc(timestamp).date() for timestamp in generator.sample(TIMESTAMPS, 7)] * 2
    queries = [
        {
            "query_text": generator.topic(),
            "video_id": generator.video(),
            "batch_id": generator.choice(batch_ids),
        }
        for _ in range(220)
    ]
    queries += [
        {**row, "query_text": "twin"} for row in queries if row["query_text"] == "tea"
    ]
    queries += [{"query_text": "alone", "video_id": "unstaged", "batch_id": 9}]
    queries += [{"query_text": "lapsed", "video_id": "only", "batch_id": 1}]
    videos = [
        generator.staged_video(n, generator.choice(batch_ids)) for n in range(260)
    ]
    videos += [
        {**generator.staged_video(-1, 1), "video_id": "only", "channel_id": "only"}
    ]
    channels = [
        generator.staged_channel(n, generator.choice(batch_ids)) for n in range(70)
    ]
    channels += [{**generator.staged_channel(-1, 1), "channel_id": "only"}]
    return {
        "topics": [
            {"query_text": topic} for topic in [*TOPICS, "tea", None, "unsearched"]
        ],
        "run_log": [
            {"batch_id": batch_id, "start_date": utc(start)}
            for batch_id, start in RUN_STARTS.items()
        ],
        "search_candidates": [generator.candidate() for _ in range(700)],
        "search_responses": generator.responses(
            70, 7, lambda: hit(generator.video(), generator.channel())
        ),
        "video_responses": generator.responses(160, 3, generator.video_item),
        "channel_responses": generator.responses(70, 3, generator.channel_item),
        "staged_videos": videos,
        "staged_channels": channels,
        "staged_queries": queries,
        "prior_channels": [
            {"channel_id": channel_id, "channel_title": generator.maybe(TITLES)}
            for channel_id in [*generator.sample(CHANNEL_IDS, 6), "dormant"]
        ],
        "prior_dates": [
            {
                "date_id": 40 - 3 * n,
                "full_date": full_date,
                "year_num": full_date.year,
                "month_num": full_date.month,
                "day_num": full_date.day,
            }
            for n, full_date in enumerate(dates)
        ],
        "prior_channel_stats": [generator.channel_fact() for _ in range(20)] * 2,
        "stored_videos": [
            generator.stored_video(video_id)
            for video_id in [*VIDEO_IDS[1:40:2], "shelved"]
        ],
        "stored_video_stats": [generator.video_fact() for _ in range(40)] * 2,
        "quarantined_rows": [
            {
                **generator.staged_video(n, None),
                "query_text": generator.choice([None, None, "tea", "unseen"]),
            }
            for n in range(60)
        ],
        "takedown_channels": [
            {"channel_id": c} for c in ("c2", "c2", "C3", "c4 ", "only", None)
        ],
    }


class _RandomDataGenerator(random.Random):
    def maybe(self, values):
        return None if self.random() < 0.1 else self.choice(values)

    def skewed(self, values):
        return values[0] if self.random() < 0.3 else self.choice(values)

    def topic(self):
        return self.skewed(TOPICS + RETIRED_TOPICS)

    def video(self):
        return self.skewed(VIDEO_IDS)

    def channel(self):
        return self.skewed(CHANNEL_IDS)

    def moment(self):
        return self.maybe([utc(timestamp) for timestamp in TIMESTAMPS])

    def candidate(self):
        return {
            "query_text": self.topic(),
            "video_id": self.maybe(VIDEO_IDS),
            "channel_id": self.maybe(CHANNEL_IDS),
            "published_at": self.moment(),
            "kind": self.maybe(["video"] * 8 + ["Video", "playlist"]),
            "event_type": self.maybe(["completed"] * 8 + ["live"]),
            "relevance": self.maybe([0.0, 0.5, 0.5, -1.0, float("nan"), float("inf")]),
            "indexed_at": utc(self.choice(TIMESTAMPS)),
        }

    def staged_video(self, row_id, batch_id):
        return {
            "row_id": row_id,
            "batch_id": batch_id,
            "video_id": self.video(),
            "video_title": self.maybe(TITLES),
            "video_description": self.maybe(["", "null", "about tea"]),
            "default_audio_language": self.choice(LANGUAGES),
            "published_at": self.moment(),
            "channel_id": self.skewed([*CHANNEL_IDS, "unknown"]),
            "viewcount": self.maybe(COUNTS),
            "likecount": self.maybe(COUNTS),
            "commentcount": self.maybe(COUNTS),
            "video_duration": self.maybe([0, 239, 240, 1200, 1201]),
            "tags": self.choice(TAG_LISTS),
        }

    def staged_channel(self, row_id, batch_id):
        return {
            "row_id": row_id,
            "batch_id": batch_id,
            "channel_id": self.channel(),
            "channel_title": self.choice([None, None, *TITLES[-3:]]),
            "channel_description": self.choice([None, None, ""]),
            "subscriber_count": self.maybe(COUNTS),
            "video_count": self.maybe(COUNTS),
            "published_at": self.moment(),
        }

    def channel_fact(self):
        return {
            "channel_id": self.choice(
                [*CHANNEL_IDS[::2], "dormant", "dormant", "orphan"]
            ),
            "date_id": self.choice([0, 41, 41, 42, *range(1, 41, 3)]),
            "subscriber_count": self.choice([None, 1, 2]),
            "video_count": self.choice([None, 1, 2]),
            "created_at": self.choice([None, date(2023, 1, 1), date(2023, 1, 2)]),
        }

    def stored_video(self, video_id):
        topic_lists = [None, [], [None], ["tea", "tea", None], self.sample(TOPICS, 4)]
        return self.staged_video(None, None) | {
            "video_id": video_id,
            "video_title": "stored",
            "video_duration": 1,
            "query_texts": self.choice(topic_lists),
        }

    def video_fact(self):
        return self.channel_fact() | {
            "video_id": self.choice([*VIDEO_IDS[1:30:3], "shelved", "lost"]),
            "date_id": self.choice([43, *range(1, 41, 3)]),
            "viewcount": self.choice([1, 2]),
            "likecount": self.choice([1, 2]),
            "commentcount": self.choice([None, 1]),
        }

    def video_item(self):
        item = video_item(
            self.video(),
            self.channel(),
            views=self.choice(["0", "007", "3000000000", "9" * 18]),
            duration=self.choice(["P0D", "P1W", "P1W2DT3H4M5S", "PT999999H", "PT15M"]),
            title=self.choice(TITLES),
            description=self.choice(["", '"quoted"\n', "🫖" * 251]),
            publishedAt=self.choice(["2024-02-29T23:59:59Z", "1969-12-31T23:59:59.5Z"]),
            defaultAudioLanguage=self.choice(LANGUAGES),
            tags=self.choice(TAG_LISTS),
        )
        item["statistics"]["commentCount"] = self.choice([None, "3"])
        return item

    def channel_item(self):
        subscribers = self.choice(["0", "999", "1000", "1000", "100000"])
        return channel_item(self.channel(), subscribers, title=self.choice(TITLES))

    def damaged(self, item):
        """Add an extra field to the item and randomly inject missing, mistyped or malformed values."""
        item["extra"] = self.choice(EXTRA_FIELDS)
        structs = [item, *(value for value in item.values() if isinstance(value, dict))]
        for struct in structs[:-1] if isinstance(item["extra"], dict) else structs:
            for field in list(struct):
                if field in BAD_VALUES and self.random() < 0.04:
                    struct[field] = self.choice(BAD_VALUES[field])
                elif self.random() < 0.01:
                    del struct[field]
                elif self.random() < 0.01:
                    struct[field] = "flat" if isinstance(struct[field], dict) else None
        return self.choice([None, 5, "text", []]) if self.random() < 0.03 else item

    def responses(self, count, max_items, make_item):
        rows = []
        for response_id in self.sample(range(1000), count):
            items = [
                self.damaged(make_item()) for _ in range(self.randint(1, max_items))
            ]
            json_options = {
                "indent": self.choice([None, 1]),
                "ensure_ascii": self.random() < 0.5,
            }
            batch_id = self.choice([9, 10, 11, 12])
            rows.append(
                {
                    "response_id": response_id,
                    "batch_id": batch_id,
                    "fetched_at": utc(f"2024-03-01 {self.choice(FETCH_TIMES)}")
                    + timedelta(days=batch_id // 2),
                    "query_text": self.topic(),
                    "body": json.dumps({"items": items}, **json_options),
                }
            )
        for row, body in zip(rows, BODIES_WITHOUT_ITEMS):
            row["body"] = body
        rows_with_duplicates = rows + self.choices(rows, k=count // 3)
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))
