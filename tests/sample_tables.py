"""Small input tables covering edge cases. All values, including the malformed CSV lines, are synthetic test data."""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from scoreloom.sources.schemas import TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

LARGEST_ID, SMALLEST_ID = 2**63 - 1, -(2**63)
HOT_USER, HOT_TITLE = 36, 10
BASE_TIMESTAMP = datetime(2024, 3, 1, tzinfo=UTC)

NAMES = [
    None,
    "",
    " ",
    "劇場版",
    "劇場版\N{IDEOGRAPHIC SPACE}星空の旅人",
    "星空の旅人 2",
    "星劇場版空",
    "劇劇場版場版",
    "ＷＸＹＺＡ",
    "wxyz b",
    "K™O",
    "ｶﾞﾝﾊﾞﾙｿﾞ",
    "𠮷田家物語",
    "\N{ACUTE ACCENT}lead",
    "e\N{COMBINING ACUTE ACCENT}clair",
    "\N{NO-BREAK SPACE}\tKa\nLo",
    "İz",
    '"quoted", \\ and \\" escaped',
    "carriage\rreturn\r\nand feed\n",
    "ends in backslash\\",
    "#hash",
    "\0nul, \0",
    '""',
    "long " * 900,
]
GENRE_LISTS = [
    None,
    "",
    "Duel",
    "duel",
    "Duel, Duel",
    "Duel, Sky Racing, Time-Loop",
    "Sky Racing,Duel",
    " Duel, , Farce, ",
    "a.b`c, Farce",
    "𠮷, ｚ",
]
MODEL_GENRES = [
    "Time-Loop",
    "Duel",
    "duel",
    "Sky Racing",
    "Never",
    "a.b`c",
    "𠮷",
    "ｚ",
    "",
]
COMPANIES = [
    None,
    "",
    "Unknown",
    "Unknown",
    "NA",
    "null",
    "Ao Co., Ltd., Bo",
    " ao ",
    "Ｚ",
    "𠮷",
]
DATES = [
    None,
    "",
    "Unknown",
    "Mar 4, 2011 to Jun 2, 2012",
    "07122005",
    "１９９９年4月",
    "199",
    "١٩٩٩",
]
DURATIONS = [
    None,
    "",
    "1 hr. 42 min.",
    "2 hrs 5 minutes",
    "1.5 hr.",
    "23 min",
    "23 min\n",
    "23 min\r",
    "２４ min.",
    "9 MIN.",
]
COUNTS = [None, 0, 0, -1, 3, 40, 500, 2**40]
SCORES = [None, -1, 0, 11, *range(1, 11), *range(4, 10)]

CSV_FILES = {
    "plain.csv": [
        "user_id,anime_id,score",
        "1,2,7",
        "1,2,7",
        "1,,",
        "",
        " ",
        "user_id,anime_id,score",
        "1,2",
        "1,2,3,4",
        "-1,2,3",
        "+1,2,3",
        "１,2,3",
        "9223372036854775807,0009,10.0",
        "9223372036854775808,2,3",
        "1,2.0,3",
        "1,2,10.5",
        "1,2,0.9",
        "1,2,7.",
        "1,2,1e0",
        "1,2,07.25",
        "1,\t2,3",
        "1,2,3\r\r",
    ],
    "windows.csv": [
        '\N{BYTE ORDER MARK}"score", note ,"anime_id","user_id",user_id\r',
        '"7.0",a, "5" ,"6",x\r',
        "\r",
        "\N{BYTE ORDER MARK}\r",
        '"",",""," 6",\r',
        '3,,""5"",6,-4\r',
    ],
    "pairs.csv": [
        "anime_id,user_id,unused",
        "4,5,",
        "99999999999999999999,5,",
        "-4.5,5,",
    ],
    "no_user.csv": ["User_id,score", "1,2"],
    "header_only.csv": ["user_id,anime_id"],
    "empty_header.csv": ["", "1", "1,2"],
}


def write_tables(folder, **tables: list[tuple]) -> str:
    """Write each table as Parquet. Row values must follow the column order of the table's schema."""
    for name, rows in tables.items():
        schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in TABLES[name].items()}
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all input tables in random row order, skewed so one user and one title each have a third of the rows."""
    rng = random.Random(7)
    title_ids = [SMALLEST_ID, -3, *range(44), LARGEST_ID]
    user_ids = [SMALLEST_ID, -19, -1, *range(40), LARGEST_ID]

    def make_title_row(anime_id: int, name: str | None) -> tuple:
        text_fields = [
            rng.choice(choices)
            for choices in (GENRE_LISTS, *[COMPANIES] * 4, DATES, DURATIONS)
        ]
        return anime_id, name, *text_fields, *rng.choices(COUNTS, k=6)

    def sample_user_title_pair(
        extra_user_ids: range, extra_title_ids: range = range(0)
    ) -> tuple:
        user_id = (
            HOT_USER
            if rng.random() < 1 / 3
            else rng.choice([*user_ids, *extra_user_ids])
        )
        candidate_title_ids = [
            None,
            None,
            900,
            901,
            *title_ids[:-4],
            LARGEST_ID,
            *extra_title_ids,
        ]
        return user_id, (
            HOT_TITLE if rng.random() < 1 / 3 else rng.choice(candidate_title_ids)
        )

    def sample_timestamp() -> datetime:
        return BASE_TIMESTAMP + timedelta(hours=rng.randrange(0, 96, 6))

    def make_rating_event(event_id: int) -> tuple:
        received_at = sample_timestamp()
        delay = rng.choice([None, 0, 0, -5, 3600, 3601, 200_000])
        rated_at = None if delay is None else received_at - timedelta(seconds=delay)
        return (
            event_id,
            *sample_user_title_pair(range(200, 215), range(950, 955)),
            rng.choice(SCORES),
            rated_at,
            received_at,
        )

    train_ids = [SMALLEST_ID, *range(-20, 1200, 3), LARGEST_ID]
    test_ids = [*range(-9, 300, 2), LARGEST_ID]
    updates = [
        (
            i,
            rng.choice([None, BASE_TIMESTAMP, sample_timestamp()]),
            *make_title_row(rng.choice([HOT_TITLE, 900, 777, *range(8)]), f"new {i}"),
        )
        for i in range(-2, 40)
    ]
    feed = [
        make_rating_event(event_id)
        for event_id in (SMALLEST_ID, *range(200), LARGEST_ID)
    ]
    tables = {
        "anime": [
            make_title_row(anime_id, NAMES[i % len(NAMES)])
            for i, anime_id in enumerate(title_ids)
        ],
        "train_ratings": [
            (i, *sample_user_title_pair(range(0)), rng.choice(SCORES))
            for i in train_ids
        ]
        + [(5000, 77, None, None)],
        "test_pairs": [(i, *sample_user_title_pair(range(100, 112))) for i in test_ids],
        "sample_submission": [
            (i, rng.choice([None, 0.5])) for i in [*test_ids[2:], 4444]
        ],
        "model_genres": [(genre,) for genre in MODEL_GENRES],
        "anime_updates": updates + updates[::5],
        "rating_feed": feed + feed[::7],
        "rating_csv_lines": [
            (10 * line_no + file_no - 30, name, line)
            for file_no, (name, lines) in enumerate(CSV_FILES.items())
            for line_no, line in enumerate(lines)
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
