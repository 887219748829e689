"""Generate raw tables of edge cases: nulls, duplicates, boundary values, ties and malformed JSON.

All data, including the corrupted text, is synthetic. The tables satisfy only the raw data
guarantees listed in the README.
"""

import json
import math
import random
from datetime import timedelta

from tests.builders import MARCH, MAY, video_id
from undertone.schemas import COUNTERS, ENGAGEMENTS

MAX_LONG, MAX_INT = 2**63 - 1, 2**31 - 1
HOT = video_id("hot")
VIDEOS = [
    HOT,
    video_id("HOT"),
    "",
    " padded ",
    "it's",
    *(video_id(f"v{n}x") for n in range(40)),
]
FETCHED_ONLY = [video_id(f"new{n}x") for n in range(6)]

COUNT_VALUES = [
    None,
    -1,
    0,
    0,
    1,
    1,
    2,
    100,
    101,
    9_999,
    10_000,
    10_500,
    99_999_500,
    10**8,
    MAX_LONG,
]
EPOCHS = [
    *(
        None,
        -1,
        0,
        546_796_800,
        1_735_660_799,
        1_735_660_800,
        1_741_478_700_000,
        -MAX_LONG,
    ),
    *(253_402_271_999, 253_402_272_000, 253_402_300_799, 253_402_300_800, MAX_LONG),
    *(
        1_751_284_800 - age
        for age in (-5, 59, 60, 3599, 3600, 86_400, 604_800, 2_591_999, 2_592_000)
    ),
]
NAMES = [
    None,
    "",
    " ",
    "园艺",
    "园艺 ",
    "Café",
    "Cafe\u0301",
    "x' OR '1'='1",
    "😀" * 101,
    "长" * 260,
]
TIDS = [None, -3, 1, 2, 9, 10, 14, 15, 19, 20, 77, MAX_LONG]
TEXT_FRAGMENTS = [
    *(
        "好看",
        "真难看",
        "ok",
        "a",
        "😀",
        "𠀀",
        '"',
        "\\",
        "e\u0301",
        "\u200b",
        ":",
        "：",
        "[",
        "]",
        "@",
    ),
    *(
        " ",
        "\u3000",
        "\xa0",
        "\x1c",
        "\x85",
        "\n",
        "\u2028",
        "回复 @某人 :",
        "回复@a：",
        "[笑]",
    ),
    *(
        "@名字-1",
        "@" + "名" * 31,
        "http://",
        "https://a.example/b",
        "www.",
        "WWW.a",
        "长" * 498,
    ),
]
MARGINS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    1.7e308,
    -1.7e308,
    0.0,
    0.0,
    0.5,
    -0.5,
    45.0,
    -800.0,
]
NOT_JSON_OBJECTS = [
    None,
    "",
    " ",
    "<html>",
    "[]",
    '[{"code": 0}]',
    "12",
    '"text"',
    "null",
    "{} {}",
]
MISTYPED_VALUES = [None, "12", "", 7, 1.5, True, [], [1], {}, {"a": 1}, 2**31, 2**70]


class _EdgeCaseGenerator(random.Random):
    def video(self) -> str:
        return HOT if self.random() < 1 / 3 else self.choice(VIDEOS + FETCHED_ONLY)

    def moment(self):
        hours = self.choice([0, 0, 15, 16, 24, 25])
        return self.choice([MARCH, MAY]) + timedelta(
            hours=hours, microseconds=self.choice([0, 1])
        )

    def message(self) -> str | None:
        text = "".join(self.choices(TEXT_FRAGMENTS, k=self.randrange(7)))
        return self.choice([None, "前排支持", "前排支持[笑]", text, text, text, text])

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 4)
        self.shuffle(rows)
        return rows

    def video_record(self, fetch_id: int, bvid: str | None) -> dict:
        unit_stats = dict.fromkeys(COUNTERS, 1)
        random_stats = {name: self.choice(COUNT_VALUES) for name in COUNTERS}
        return {
            **{
                name: self.choice(NAMES)
                for name in ("category", "title", "description", "tname")
            },
            "fetch_id": fetch_id,
            "bvid": bvid,
            "aid": self.choice(COUNT_VALUES),
            "pubdate": self.choice(EPOCHS),
            "duration": self.choice([None, -1, 0, 59, 36_005, MAX_INT]),
            "uploader": self.choice(
                [None, {"mid": self.choice(COUNT_VALUES), "uname": self.choice(NAMES)}]
            ),
            "stat": self.choice(
                [None, unit_stats, unit_stats, random_stats, random_stats, random_stats]
            ),
            "tid": self.choice(TIDS),
            "fetched_at": self.moment(),
        }

    def comment(self, arrival_id: int) -> dict:
        return {
            **{
                name: self.choice(COUNT_VALUES)
                for name in ("aid", "like_count", "reply_count")
            },
            "arrival_id": arrival_id,
            "bvid": self.video(),
            "rpid": self.randrange(-5, 500) if self.random() < 0.95 else None,
            "uid": self.choice([None, -1, 1, 2, 3, MAX_LONG]),
            "uname": self.choice(NAMES),
            "user_level": self.choice([None, 0, 6]),
            "ctime": self.choice(EPOCHS),
            "message": self.message(),
            "fetched_at": self.moment(),
        }

    def answer(self, rpid: int, model_name: str) -> dict:
        return {
            "rpid": rpid,
            "model_name": model_name,
            "bvid": self.video(),
            "like_count": self.choice(COUNT_VALUES),
            "logit_neg": self.choice(MARGINS) if self.random() < 0.1 else 0.0,
            "logit_pos": (
                self.choice(MARGINS) if self.random() < 0.3 else self.gauss(0, 2)
            ),
            "scored_at": self.moment(),
        }

    def spoiled(self, value):
        """Corrupt a JSON value by randomly dropping fields or changing their types."""
        if self.random() < 0.04:
            return self.choice(MISTYPED_VALUES)
        if isinstance(value, dict):
            return {
                key: self.spoiled(child)
                for key, child in value.items()
                if self.random() > 0.02
            }
        return (
            [self.spoiled(child) for child in value]
            if isinstance(value, list)
            else value
        )

    def body(self, document: dict) -> str | None:
        text = json.dumps(
            self.spoiled(document), indent=1, ensure_ascii=self.random() < 0.5
        )
        edge_cases = [
            text[:-2],
            text + " x",
            text + "]",
            f"\n {text}\n",
            *NOT_JSON_OBJECTS,
        ]
        return self.choice(edge_cases) if self.random() < 0.12 else text

    def video_document(self) -> dict:
        return {
            **{name: self.choice(NAMES) for name in ("title", "desc", "tname")},
            "bvid": self.video(),
            "aid": self.choice(COUNT_VALUES),
            "category": self.choice([None, "", " ", "园艺"]),
            "pubdate": self.choice(EPOCHS),
            "duration": self.choice(COUNT_VALUES),
            "owner": {
                "mid": self.choice(COUNT_VALUES),
                "name": self.choice(NAMES),
                "face": "extra",
            },
            "stat": {name: self.choice(COUNT_VALUES) for name in ENGAGEMENTS},
            "tid": self.choice(TIDS),
        }

    def comment_element(self) -> dict:
        """Generate a comment with the fields of both the comment document and reply page schemas."""
        user_id = self.randrange(3)
        message = self.message()
        return {
            **{"uid": user_id, "uname": "某人", "level": 3, "message": message},
            **{
                "mid": user_id,
                "member": {"uname": "某人", "level_info": {"current_level": 3}},
            },
            "content": {"message": message},
            "rpid": self.randrange(150),
            "ctime": self.choice(EPOCHS),
            "like": self.choice(COUNT_VALUES),
            "rcount": self.choice(COUNT_VALUES),
        }

    def landing_file(self, file_id: int) -> dict:
        comments = [self.comment_element() for _ in range(self.randrange(6))]
        folder, document = self.choice(
            [
                ("videos", self.video_document()),
                ("comments", {"bvid": self.video(), "aid": 1, "comments": comments}),
            ]
        )
        metadata = {
            "folder": folder,
            "file_name": "same name.json",
            "written_at": MARCH,
        }
        return {"file_id": file_id, "body": self.body(document), **metadata}

    def call(self, call_id: int) -> dict:
        videos = [
            {"bvid": self.video(), "aid": self.choice(COUNT_VALUES)}
            for _ in range(self.randrange(5))
        ]
        endpoint, data = self.choice(
            [
                (
                    self.choice(["weekly", "precious", "popular", "ranking", "other"]),
                    {"list": videos},
                ),
                ("view", self.choice([None, {}, *[self.video_document()] * 5])),
                (
                    "reply",
                    {
                        "replies": [
                            self.comment_element() for _ in range(self.randrange(5))
                        ]
                    },
                ),
            ]
        )
        return {
            "call_id": call_id,
            "endpoint": endpoint,
            "bvid": self.choice([None, *VIDEOS[:25]]),
            "page_no": self.choice([None, -MAX_INT - 1, 0, 1, 1, 1, 2, 2, 3, 51]),
            "http_status": self.choice([None, 412, 502, *[200] * 12]),
            "body": self.body(
                {"code": self.choice([0, 0, 0, 0, 0, -404, -352]), "data": data}
            ),
            "called_at": self.moment(),
        }

    def analyze_request(self, request_id: int) -> dict:
        bvid = self.choice([self.video(), *FETCHED_ONLY[:2], video_id("unknown")])
        inputs = [
            None,
            bvid,
            bvid.lower(),
            bvid[:-1],
            f"https://v.example/{bvid}9?p={HOT}",
        ]
        return {
            "request_id": request_id,
            "user_input": self.choice(inputs),
            "requested_at": MARCH,
        }

    def page_request(self, request_id: int) -> dict:
        sort_orders = [
            "dynamic",
            "static",
            "Static",
            "hot",
            "latest",
            "sentiment_pos",
            "sentiment_neg",
        ]
        return {
            "request_id": request_id,
            "route": self.choice(["rank", "detail", "comments", "other"]),
            "bvid": self.choice([None, self.video(), self.video()]),
            "category": self.choice(NAMES),
            "sort_by": self.choice([None, *sort_orders]),
            "label_filter": self.choice(
                [None, "", "Positive", "positive", "negative", "neutral"]
            ),
            "page_size": self.choice([None, -1, 0, 1, 3, 150, MAX_INT]),
            "page_offset": self.choice([None, None, -1, 0, 2, 20, 99, MAX_INT]),
            "requested_at": MARCH,
        }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    gen = _EdgeCaseGenerator(seed)
    model_outputs = [
        gen.answer(rpid, model)
        for rpid in range(-5, 500)
        for model, coverage in (("v1", 0.5), ("v2", 0.9), ("V1", 0.02))
        if gen.random() < coverage
    ]
    labels = [
        {
            "rpid": rpid,
            "message": gen.message(),
            "is_positive": gen.choice([None, True, False]),
            "holdout": rpid % 5 == 0,
        }
        for rpid in range(0, 500, 3)
    ]
    crawled_videos = [
        gen.video_record(n, gen.choice([None, *VIDEOS, gen.video()]))
        for n in range(120)
    ]
    rules = [
        (2, 10, 20, "木作"),
        (1, 14, 16, "观鸟"),
        (3, -5, 0, "航模"),
        (4, 80, 70, "倒置"),
    ]
    return {
        "raw_videos": gen.with_copies(crawled_videos),
        "ondemand_videos": [
            gen.video_record(n, gen.choice([HOT, *FETCHED_ONLY])) for n in range(16)
        ],
        "raw_comments": gen.with_copies([gen.comment(n) for n in range(800)]),
        "model_outputs": gen.with_copies(model_outputs),
        "comment_labels": labels,
        "landing_files": [gen.landing_file(n) for n in range(200)],
        "api_responses": [gen.call(n) for n in range(400)],
        "done_log": [
            {"bvid": line}
            for line in ["", "", HOT + " ", HOT.lower(), *VIDEOS[5:12] * 2]
        ],
        "analyze_requests": [gen.analyze_request(n) for n in range(120)],
        "page_requests": [gen.page_request(n) for n in range(400)],
        "category_map": [
            {"tid": tid, "sub_name": f"子区{tid}", "main_name": "园艺"}
            for tid in (1, 2, 15)
        ],
        "category_ranges": [
            dict(zip(("rule_id", "tid_from", "tid_to", "main_name"), rule))
            for rule in rules
        ],
    }
