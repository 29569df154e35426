"""Generate test datasets: one with edge-case rows and skewed keys, and one with empty tables.

All senders, messages and corrupted values are synthetic.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from talkmill import schemas
from tests.support.frames import write_table
from tests.support.workbooks import make_edge_case_workbook_files

CUTOFF = datetime(2024, 4, 29, 12)

SENDERS = [
    *(None, "", " ", "Guest", '"guest"', "“guest”", "\xa0guest\t", '""', "007", "a,b"),
    *("é", "é", "\U0001f642", "～", *(f"user{number}" for number in range(6))),
]
INTENTS = [
    *(
        None,
        "",
        "Fallback",
        " fallback",
        "bot_khong_hieu",
        'say "hi", then go',
        "\U0001f642",
    ),
    *(
        "～",
        "x" * 100,
        "y" * 101,
        "\U0001f642" * 100,
        *["fallback", "pay", "track", "ask"] * 4,
    ),
]
TEXTS = [
    *(
        None,
        "",
        " \t",
        "hello",
        "HELLO ",
        "hello\r\n there",
        "hello  there",
        "???",
        "\U0001f642",
    ),
    *("café", "CAFÉ", 'a "quoted", text\\', "#not a comment", "line\rbreak", "null"),
]
CHANNELS = [None, "", "web", "web", "Web", "app"]
SCORES = [None, math.nan, 0.0, 0.05, 0.15, 0.3, 0.6, 0.6, 0.7, 0.95, 1.0]
BAD_TIMES = [
    *(
        None,
        "",
        "   ",
        "junk",
        "2024-02-30 10:00:00",
        "2024-04-28 24:00:00",
        "2024-04-28",
    ),
    *(
        "2024-4-28 10:00:00",
        "2024-04-28 10:00:00 ",
        "2024-04-28 10:00:00\n",
        "2024-04-28T10:00:00",
    ),
    *("28.04.2024 10.00.00", "31-APR-24 01.00.00 PM", "28-APR-24 13.00.00 PM"),
    "28-XYZ-24 10.00.00",
]
EXPORT_TIME_FORMATS = [
    *("%d-%b-%y %I.%M.%S.%f000 %p", "%d-%b-%y %I:%M:%S %p", "%d-%b-%y %H.%M.%S.%f"),
    *("%d/%m/%Y %H.%M.%S", "%d/%m/%Y %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S.%f"),
]
EDGE_CASE_IDS = [None, None, 0, -1, 2**63 - 1, -(2**63)]
GAP_SECONDS = [0, 0, 1, 40, 40, 600, 1799, 1800, 1801]
CONSOLE_LINES = [
    *(
        '"2024-01-01","pay","4","0"',
        "“2024-01-01”,“pay”,“5”,“1”",
        " 2024-01-01 ,\tpay\xa0, 007 ,",
    ),
    *(
        '"2024-01-02","","",""',
        "2024-01-02,ask,1,2,extra",
        "2024-01-02,ask,999999999,0",
        "",
        " ",
    ),
    *(
        '"log_date","intent_group","total","fallback"',
        "WARNING: slow",
        "2024-01-02,ask,1",
        ",,,",
    ),
    *(
        "2024-02-30,ask,1,1",
        "2024-1-2,ask,1,1",
        "2024-01-02,a,b,1,1",
        "2024-01-02,ask,-1,0",
    ),
    *(
        "2024-01-02,ask,1234567890,0",
        "2024-01-02,ask,٣,0",
        f"2024-01-03,{'x' * 100},1,1",
    ),
    f"2024-01-03,{'y' * 101},1,1",
]
CHECKPOINTS = [
    *("", "null", "[]", '{"other": 1}', '{"last_processed_timestamp": null}'),
    '{"last_processed_timestamp": "2024-04-01T00:00:00"}',
    f'{{"last_processed_timestamp": "{CUTOFF.isoformat()}"}}',
    '{"last_processed_timestamp": "2024-06-31T00:00:00"}',
    '{"last_processed_timestamp": "2024-06-01 00:00:00"}',
    '{"last_processed_timestamp": "2024-06-01T00:00:00"',
]

TABLE_SCHEMAS = {
    "chat_logs": schemas.CHAT_EXPORT_SCHEMA,
    "bot_predictions": schemas.PREDICTION_EXPORT_SCHEMA,
    "processed_logs": schemas.LOG_SCHEMA,
    "export_workbooks": schemas.WORKBOOK_FILES_SCHEMA,
    "stat_lines": schemas.CONSOLE_LINES_SCHEMA,
    "task_runs": schemas.TASK_RUNS_SCHEMA,
    "load_checkpoints": schemas.CHECKPOINT_VERSIONS_SCHEMA,
}


def write_empty_tables(data_dir: Path) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet", [], schema)
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    tables = {
        "chat_logs": _generate_chats(rng),
        "bot_predictions": _generate_predictions(rng),
        "processed_logs": _generate_log(rng),
        "export_workbooks": make_edge_case_workbook_files(),
        "stat_lines": [(i, i // 9, line) for i, line in enumerate(CONSOLE_LINES * 2)],
        "task_runs": _generate_task_runs(rng),
        "load_checkpoints": [(i, CUTOFF, text) for i, text in enumerate(CHECKPOINTS)],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(data_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    return str(data_dir)


def _random_id(rng: random.Random, hot_key: int, id_range: range) -> int | None:
    return rng.choices(
        [hot_key, rng.choice(EDGE_CASE_IDS), rng.choice(id_range)], [10, 2, 18]
    )[0]


def _random_export_time(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(BAD_TIMES)
    offset_seconds = rng.choice(
        [0, 0, 1e-6, 0.5, 600, 600.000001, rng.uniform(-2e5, 3e5), 43200]
    )
    text = (CUTOFF + timedelta(seconds=offset_seconds)).strftime(
        rng.choice(EXPORT_TIME_FORMATS)
    )
    return rng.choice([str.upper, str.lower, str])(text)


def _make_export_metadata(row_index: int, rows_per_export: int) -> tuple[int, date]:
    return 3 * row_index, date(2024, 4, 30) + timedelta(
        days=row_index // rows_per_export
    )


def _generate_chats(rng: random.Random) -> list[tuple]:
    return [
        (
            *_make_export_metadata(row_index, 100),
            _random_id(rng, 1, range(150)),
            rng.choice(SENDERS),
            _random_export_time(rng),
            rng.choice(CHANNELS),
            rng.choice(TEXTS),
        )
        for row_index in range(200)
    ]


def _generate_predictions(rng: random.Random) -> list[tuple]:
    return [
        (
            *_make_export_metadata(row_index, 150),
            _random_id(rng, 1000, range(700, 1200)),
            _random_id(rng, 1, range(170)),
            rng.choice(INTENTS),
            *rng.choices(SCORES, k=2),
            _random_export_time(rng),
            (
                "31-DEC-99 12.00.00 AM"
                if rng.random() < 0.03
                else _random_export_time(rng)
            ),
        )
        for row_index in range(450)
    ]


def _generate_log(rng: random.Random) -> list[tuple]:
    """Generate short sessions, a third from one sender. Some span midnight or a DST transition."""
    session_starts = [
        datetime(2024, 3, 10, 1, 50),
        datetime(2024, 3, 31, 23, 45),
        datetime(2024, 4, 28),
    ]
    session_starts *= 4
    session_starts += [
        CUTOFF - timedelta(minutes=rng.randrange(9 * 24 * 60)) for _ in range(150)
    ]
    rows = []
    for event_time in session_starts:
        sender = rng.choice(["guest", *rng.choices(SENDERS, k=2)])
        for _ in range(rng.randint(1, 9)):
            event_time += timedelta(seconds=rng.choice(GAP_SECONDS))
            rows += [_generate_log_row(rng, sender, event_time)] * rng.choice(
                [1] * 9 + [3]
            )
    outage_fields = (
        1,
        1,
        "fallback",
        0.1,
        0.6,
        "2024-04-28 09:59:59",
        None,
        "guest",
        "web",
        "hello",
    )
    return rows + [(*outage_fields, "fallback")] * 60


def _generate_log_row(
    rng: random.Random, sender: str | None, event_time: datetime
) -> tuple:
    created_time, updated_time = (
        rng.choices(
            [str(event_time), rng.choice(BAD_TIMES), _random_export_time(rng)],
            [20, 2, 1],
        )[0]
        for _ in range(2)
    )
    chat_fields = (sender, rng.choice(CHANNELS), rng.choice(TEXTS))
    return (
        _random_id(rng, 750, range(900)),
        _random_id(rng, 1, range(400)),
        rng.choice(INTENTS),
        *rng.choices(SCORES, k=2),
        created_time,
        updated_time,
        *(chat_fields if rng.random() < 0.9 else (None, None, None)),
        rng.choice(INTENTS),
    )


def _generate_task_runs(rng: random.Random) -> list[tuple]:
    return [
        (
            run_id,
            rng.choice(
                ["gold_chat_stats", "gold_chat_stats", "GOLD_CHAT_STATS", "log_load"]
            ),
            datetime(2024, 4, rng.randint(20, 30), 1),
            None,
            rng.choice(["SUCCESS", "FAILED", "FAILED", "RUNNING", "success"]),
            rng.choice([None, 1, 2]),
            rng.choice([None, "out of memory\n\tat stage 0"]),
        )
        for run_id in range(40)
    ]
