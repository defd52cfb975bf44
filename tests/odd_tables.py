"""Small tables sampled from edge-case values. All data, including the malformed JSON, is synthetic.

Each field has low cardinality, so ties, duplicates and boundary values are common.
"""

from __future__ import annotations

import json
import random

from tests.samples import LANGUAGE_MARKER_ROWS, at, make_stream_record

_random = random.Random(7)

IDS = [None, "", "P1", *(f"p{i}" for i in range(40))]
NETWORKS = [
    None,
    "",
    " X ",
    "x",
    "Twitter",
    "Reddit",
    "INSTAGRAM",
    "Instagram",
    "a/b=c %41",
    "007",
]
HANDLES = [
    None,
    "",
    "@",
    "ana",
    "@Ana",
    "u/ana ",
    "U/Ana",
    " @bo",
    "bo",
    "cy",
    "@@cy",
    "Ñu",
]
ACCOUNTS = ["", "ana", "ana", "bo", "cy", "ñu"]
COUNTS = [None, 0, 1, 3, 5, 6, 20, 100, 100, 1 << 40]
FLAGS = [None, True, False]
TAG_LISTS = [
    None,
    [],
    [None],
    ["", "#"],
    ["#sol", "sol", "sol"],
    ["##Mar", " #sol "],
    ["mar", None, "año", "sol"],
]
MENTION_LISTS = [
    None,
    [],
    [None, "", "@"],
    ["@ana"],
    ["bo", "@bo", "@@Cy"],
    ["@ana", "ñu", "nobody"],
]
TEXTS = [
    "",
    "\u00a0\t ",
    "ok",
    "🙂🙂🙂",
    "the and el",
    " the and de\u2003",
    "el gato de la casa à",
    "ZORK! you zork2 zorkish drök-drök",
    "one two three four five six seven eight nine Zork",
    "z0rk *z*rk* dr*k zor* @bo",
    '**The** cat!!!?\n\n#Sol#mar_2 a@Bo.x e\u0301 {"}\\',
    "Buy the same thing right now",
    "BUY THE SAME THING RIGHT NOW",
    "the filler " * 2000 + "zork #año",
]
TIME_TEXTS = [
    None,
    "",
    "yesterday",
    "1709510400",
    "04/03/2024 10:00",
    "2024-02-30T10:00:00",
    "2024-03-04T24:00:00",
    "2024-03-04",
    "2024-03-04T00:00:00",
    " 2024-03-04 06:00:00 ",
    "2024-03-04T05:59:59.999999Z",
    "2024-03-04T01:00:00+05:30",
    "2024-03-03T23:00:00-07:00",
]
INSTANTS = [
    at(days=days, minutes=minutes)
    for days in (0, 1, 7, 8, 22)
    for minutes in (0, 10, 20, 50, 81, 1430)
]
MALFORMED_PAYLOADS = [
    "",
    " ",
    "{}",
    "null",
    "17",
    '"text"',
    '[{"id": "p1"}]',
    '{"id": "p1"',
    '{"id": "p1"} tail',
]


def _generate_rows(count: int, **choices: list) -> list[dict]:
    return [
        {name: _random.choice(options) for name, options in choices.items()}
        for _ in range(count)
    ]


def _raw_posts(count: int) -> list[dict]:
    comment = {"usuario": "Bo", "texto": "zork", "karma": -2, "timestamp": None}
    counter_columns = (
        "likes",
        "upvotes",
        "comentarios",
        "num_comentarios",
        "replies",
        "seguidores",
        "views",
        "alcance",
    )
    posts = _generate_rows(
        count,
        id=IDS,
        red_social=NETWORKS,
        usuario=HANDLES,
        usuario_original=HANDLES,
        timestamp=TIME_TEXTS,
        hashtags=TAG_LISTS,
        menciones=MENTION_LISTS,
        idioma=[None, "en", " ES "],
        subreddit=[None, "", "Cats", " cats"],
        comentarios_top=[
            None,
            [],
            [None],
            [comment, comment],
            [dict.fromkeys(comment)],
        ],
        coordenadas=[
            None,
            {"lat": -0.5, "lon": 180.0},
            {"lat": 90.5, "lon": 0.0},
            {"lat": None, "lon": 1.0},
        ],
        **dict.fromkeys(
            ("caption", "texto", "titulo", "body"), TEXTS + [None] * len(TEXTS)
        ),
        **dict.fromkeys(counter_columns, [*COUNTS, -1]),
        **dict.fromkeys(("es_retweet", "verificado", "es_patrocinado"), FLAGS),
    )
    return posts + posts[:10]


def _cleaned_posts(count: int, **choices: list) -> list[dict]:
    return _generate_rows(
        count,
        platform=[None, "", "x", "twitter", "reddit", "instagram", "instagram"],
        user_id=ACCOUNTS,
        hashtags=TAG_LISTS,
        mentions=MENTION_LISTS,
        tipo_contenido=[None, "reel"],
        es_patrocinado=FLAGS,
        **dict.fromkeys(
            ("likes", "comments", "followers", "impressions", "reach", "saves"), COUNTS
        ),
        **choices,
    )


def _curated_posts() -> list[dict]:
    posts = _cleaned_posts(
        120,
        content=TEXTS,
        event_timestamp=INSTANTS,
        ingestion_timestamp=INSTANTS,
        detected_language=["en", "es", "unknown"],
    )
    return [
        {**post, "post_id": f"p{i}", "event_date": post["event_timestamp"].date()}
        for i, post in enumerate(posts, start=20)
    ]


def _stream_records() -> list[dict]:
    posts = _raw_posts(100)
    schema_drift_posts = [
        {**post, "likes": "17", "upvotes": "1.2K", "new": []} for post in posts[:9]
    ]
    payloads = [*posts, *MALFORMED_PAYLOADS, *schema_drift_posts]
    arrival_times = [
        at(),
        at(hours=1),
        at(hours=6),
        at(hours=6, microseconds=1),
        at(days=9),
    ]
    records = [
        make_stream_record(
            i, payload, _random.choice(arrival_times), _random.choice("ab-")
        )
        for i, payload in enumerate(payloads)
    ]
    return records + records[::7]


def _landed_files() -> list[tuple]:
    posts = _raw_posts(12)
    intact_contents = [
        "",
        "".join(map(json.dumps, posts)),
        "\n".join(map(json.dumps, posts)),
        json.dumps(posts, indent=2),
    ]
    file_contents = intact_contents + [text[:-9] for text in intact_contents]
    return [
        (f"2024/03/file-{i}", at(days=3 * i), text)
        for i, text in enumerate(file_contents)
    ]


EDGE_CASE_TABLES = {
    "raw_posts": _raw_posts(150),
    "stream_records": _stream_records(),
    "landed_files": _landed_files(),
    "canonical_posts": _generate_rows(
        120,
        post_id=IDS,
        platform=NETWORKS,
        user_id=HANDLES,
        content=[None, *TEXTS],
        timestamp=TIME_TEXTS,
        hashtags=TAG_LISTS,
        **dict.fromkeys(
            ("likes", "comments", "followers", "impressions", "reach", "saves"),
            [*COUNTS, -1],
        ),
    ),
    "staged_posts": _cleaned_posts(
        90, post_id=IDS[1:], content_clean=TEXTS[4:7], timestamp=[None, *INSTANTS[6:8]]
    ),
    "curated_posts": _curated_posts(),
    "labeled_texts": [
        {"text_id": i, **row}
        for i, row in enumerate(
            _generate_rows(
                60, content=[None, *TEXTS], lang=[None, "en", "es"], toxic=FLAGS
            )
        )
    ],
    "language_markers": [*LANGUAGE_MARKER_ROWS, ("THE", "en"), ("el", "es")],
    "offensive_terms": [("zork",), ("Zork",), ("drök",), ("unused",), ("it's",)],
}
