"""Edge-case rows for each table. All data is synthetic, including the malformed files and text."""

from tests.building import make_timestamp, random_uint8_array, png, make_png_file

SAMPLE_PNG = png(random_uint8_array(6, 9, 3), filters=range(5))
# A 2 x 1 JPEG: start marker, frame header, scan header, one data byte, end marker.
SAMPLE_JPEG = bytes.fromhex(
    "ffd8 ffc0000b080001000201011100 ffda0008010100003f00 00 ffd9"
)
# Invalid data with JPEG markers, and random bytes with PNG headers declaring increasingly large dimensions.
MALFORMED_IMAGES = [
    bytes.fromhex("ffd8ffffdaffd9"),
    *(
        make_png_file(side, side, 0, random_uint8_array(200_000).tobytes())
        for side in (1000, 13_000, 14_000, 2**31)
    ),
]

TITLES = [
    None,
    "",
    " \t ",
    "NULL",
    "NaN",
    '""',
    ' say "hi", \\"twice\\" \\',
    "one\r\ntwo\nthree\rfour\n",
    "#first\x00nul\x1a",
    "\ufeffmark",
    "İSTANBUL'DA IŞIK ÇĞÖŞÜ \u212a",
    "awww, see HTTP://x.example/a\u00a0next www\u2003http\x1cend",
    "🎉" * 81,
    "x" * 80,
    " ".join(f"word{number}" for number in range(600)),
]
_IDS = [
    "",
    "_edge",
    "-edge",
    "Edge",
    "edge",
    "ed.ge",
    "çé😀٣",
    "007",
    *(f"edge{n}" for n in range(len(TITLES) - 8)),
]
_URLS = [
    None,
    "",
    "\u2003\n",
    "slow",
    "slow-broken",
    "exact",
    "empty",
    "partial",
    "unknown",
    "shared",
    "shared",
]
_CHANNELS = ["tied", "silent", "unlisted", None, "zero"]
_CREATED = [
    "2025-03-01",
    "2025-03-01T00:00:00.000001Z",
    " 2025-02-28 00:00:00 ",
    "2025-02-28T00:00:00.5",
    "2025-03-01T02:00:00+03:00",
    "2025-02-30",
    "2025-02-01T10:00",
    "2025-02-01Z",
    "2025-2-1",
    "2025-02-01\n",
    "today",
]
_BASE_SEQ = 2**62


def _get_cyclic_value(values: list, index: int):
    return values[index % len(values)]


def _samples() -> list[tuple]:
    # Every ID has tied timestamps, an unchanged rank across several samples, and a final zero-duration rank change.
    rank_history = [
        (40, make_timestamp(1)),
        (9, make_timestamp(1)),
        (9, make_timestamp(1, 0, 18_000_000)),
        (12, make_timestamp(1, 0, 54_000_000)),
        (11, make_timestamp(3)),
        (30, make_timestamp(3)),
    ]
    rows = [
        (video_id, rank + index % 3, timestamp)
        for index, video_id in enumerate(_IDS)
        for rank, timestamp in rank_history
    ]
    rows += [
        ("still", 1, make_timestamp(1)),
        ("still", 1, make_timestamp(2)),
        ("once", 5, make_timestamp(1)),
        ("stray", -3, make_timestamp(2)),
        ("stray", 0, make_timestamp(1)),
    ]
    rows += [
        (None, 1, make_timestamp(1)),
        ("edge", None, make_timestamp(2)),
        ("edge", 1, None),
        ("unranked", None, None),
    ]
    return [(_BASE_SEQ + offset, *row) for offset, row in enumerate(rows)]


_REPORT = (
    "num__pca1: 9\r\nheader\rnum__title_emb_1: .5\n\n\u00a0num__title_emb_2: \t5. \nnum__title_emb_1: 0\n"
    "num__title_emb_3: 1e999\nnum__title_emb_4: 1d\nnum__title_emb_5: ٣\na: b: 1\nnum__pca2: -2E-1\n"
    "spaced : +1\n: 2\nNUM__TOTAL_HOURS: 1\nnum__title_emb_2: nan\ncat__thumbnail_cluster_0: 5\nchannel_x:1"
)

EDGE_CASE_ROWS = {
    "videos": [
        (
            video_id,
            title,
            _get_cyclic_value(_CHANNELS, index),
            _get_cyclic_value(["", None, "É", "10"], index),
            make_timestamp(0),
            _get_cyclic_value(_URLS, index),
        )
        for index, (video_id, title) in enumerate(zip(_IDS, TITLES, strict=True))
    ],
    "video_stats": _samples(),
    "channels": [
        ("tied", " padded ", None, ""),
        ("silent", None, "", None),
        ("zero", "Zero", "2020-02-29", "tr"),
        *(
            (f"aged{index}", "Aged", created_at, "XA")
            for index, created_at in enumerate(_CREATED)
        ),
    ],
    "channel_statistics_log": [
        (_BASE_SEQ + 1, "tied", 2**40, 10_000, 5, make_timestamp(2)),
        (_BASE_SEQ + 2, "tied", 2**40, 10_000, 5, make_timestamp(2)),
        (_BASE_SEQ + 3, "tied", None, 9_999, None, make_timestamp(2)),
        (_BASE_SEQ + 4, "tied", 1, 1, 1, make_timestamp(1)),
        (_BASE_SEQ + 5, "silent", 1, 1, 1, None),
        (_BASE_SEQ + 6, "unlisted", 7, 10_000_000, 7, make_timestamp(1)),
        (_BASE_SEQ + 7, "zero", 50, 0, 0, make_timestamp(1)),
        (_BASE_SEQ + 8, None, 1, 1, 1, make_timestamp(9)),
    ],
    "thumbnail_files": [
        *(
            (f"{name}.jpg", SAMPLE_PNG)
            for name in (
                "",
                "_edge",
                "._edge",
                "ed.ge",
                "edge.old",
                "stray",
                "a%20b [1]*:",
            )
        ),
        ("Edge.JPG", SAMPLE_PNG),
        ("edge.jpg", SAMPLE_PNG[:-1]),
        ("-edge.jpg", b""),
    ],
    "thumbnail_responses": [
        ("slow", 200, 10_001, SAMPLE_PNG),
        ("slow-broken", None, 20_000, None),
        ("exact", 200, 10_000, SAMPLE_PNG),
        ("empty", 200, 1, None),
        ("partial", 206, 1, SAMPLE_PNG),
        ("shared", 200, 1, SAMPLE_PNG),
        ("", 200, 1, SAMPLE_PNG),
    ],
    "title_vectors": [
        (video_id, (random_uint8_array(64, seed=len(video_id)) / 255).tolist())
        for video_id in _IDS
    ],
    "image_vectors": [
        (video_id, (random_uint8_array(64, seed=index) / 255).tolist())
        for index, video_id in enumerate(_IDS)
    ],
    "scoring_requests": [
        *(
            (-100 - index, make_timestamp(1), title, None, SAMPLE_PNG, 0, 0, 0)
            for index, title in enumerate(TITLES)
        ),
        *[(-1, make_timestamp(2), "thrice", "a.png", SAMPLE_PNG, 2**40, 2**50, 1)] * 3,
        (-2, make_timestamp(1), "no image", "a.png", None, None, -1, 1),
        (-3, make_timestamp(1), "no counter", "a.png", b"junk", -1, None, 1),
        (-4, make_timestamp(1), "negative", "a.png", b"junk", 1, 1, -1),
        (-5, make_timestamp(1), "cut", "a.png", SAMPLE_PNG[:-1], 1, 1, 1),
        (-6, make_timestamp(1), "empty", "a.png", b"", 1, 1, 1),
    ],
    "importance_reports": [
        ("_edge.txt", _REPORT),
        ("empty.txt", ""),
        ("zero.txt", "\n\nx: 0\ny: -0.0"),
    ],
    "prediction_log": [
        *(
            (video_id, "edges", probability)
            for video_id in _IDS
            for probability in (0.0, 0.4, 0.5, 0.65, 1.0)
        ),
        *(
            ("edge", "invalid", probability)
            for probability in (None, float("nan"), 1.01, -0.01)
        ),
        ("still", "positives_only", 0.2),
        ("unranked", "unlabelled", 0.5),
    ],
}
