"""Generate a small synthetic test archive in which nearly every row is an edge case.

The data is skewed: one user has over a third of the records, and duplicates of a single record
make up a third of each log's rows. Offsets repeat across partitions and exceed 53 bits.
"""

import random
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

from logtally.sources.records import COMMITS_SCHEMA, WIRE_SCHEMA
from tests.support import START, make_transaction_payload, record, write_rows

USERS = [
    *["tavmireth"] * 6,
    "",
    " ",
    "Oskelune",
    "oskelune",
    "null",
    "none",
    "😀",
    "～",
    "a\nb",
]
WORDS = [
    "va",
    "va",
    "Va",
    "VA",
    "lo",
    "",
    "",
    "É",
    "é",
    "Дом",
    "😀",
    "～",
    "a\tb",
    "x,\n",
]
VOTE_TEMPLATES = [
    *(
        "{},red",
        "{},RED",
        "{},green",
        "{},Blue,,",
        "{},x,y,blue",
        "{},yellow",
        "{},mauve",
    ),
    *("{}, red", "{},", "{}", ",red", "red,", ",", ",,,"),
]
AMOUNTS = [
    *(0, 1, 2, 3, 5, 8, -1, -4, -20, 900, 2**31, -(2**31), -3 * 2**31, 2**53 + 1),
    *("-2.9", "1e2", '"7"', '"n/a"', "true", "null", "[1]", 2**64),
]
TIMES = [
    *(f"2024-03-{day:02d}T00:00:00Z" for day in (1, 1, 2, 11, 11, 21)),
    *(
        "2024-03-01T23:59:59.999999999Z",
        "2024-03-02T00:00:00.12Z",
        "1969-12-31T23:59:59.5Z",
    ),
    *("2400-01-01T00:00:00Z", "2024-02-30T00:00:00Z", "2024-03-05T12:00:00"),
    *("2024-03-05T00:00:00+18:00", "2024-03-05T00:00:00-18:01"),
]
PURCHASE_FIELDS = [
    *(
        "product=tea",
        "product=Tea",
        "product=",
        "product=a=b",
        "product=😀",
        "xproduct=jam",
    ),
    *(
        "cents=250",
        "cents=007",
        "cents=",
        "cents=1.5",
        "cents=1234567890",
        "for={}",
        "free text",
    ),
]
PROFILES = [
    *(
        None,
        None,
        "",
        "null",
        "city=a;tier=gold",
        "city=a;tier=gold",
        "city=A;tier=",
        "city=",
    ),
    *("tier=unknown;city=b;city=c", 'bio="x"\\\ncity=z;tier=gold'),
]
RAW_VALUES = [b"", b"plain", b"caf\xe9", b"\xef\xbb\xbf\x00", "�".encode(), b"\xf0\x9f"]
# Record timestamps relative to START, covering ties, day and phase boundaries, and missing days.
DELAYS = [
    timedelta(days=days, microseconds=micros)
    for days in (0, 1, 2, 3, 10, 12, 19, 20)
    for micros in (0, 0, -1, 3_600_000_000)
]


def write_archive(archive_dir: Path, records_per_log: int) -> str:
    """Write each table as a directory of three Parquet files and return the archive path."""
    rng = random.Random(7)

    def generate_line() -> str:
        return " ".join(rng.choices(WORDS, k=rng.randrange(8)))

    def generate_transaction() -> str:
        payload = make_transaction_payload(rng.choice(AMOUNTS), rng.choice(TIMES))
        return rng.choice(
            [
                *[payload] * 9,
                *[make_transaction_payload(3)] * 5,
                payload[:-1],
                "[]",
                "{}",
            ]
        )

    def generate_purchase() -> str:
        fields = rng.sample(PURCHASE_FIELDS, rng.randrange(5))
        return ";".join(fields).format(rng.choice([*USERS, "stranger"]))

    def generate_log(
        topic: str, value_factory: Callable[[], object], keys: list
    ) -> list[dict]:
        records = [
            record(
                i // 3 * 2 - i // 30 + (2**53 if i > 300 else 0),
                value_factory() if rng.random() < 0.95 else None,
                rng.choice([*keys, None]),
                partition=i % 3,
                time=START + rng.choice(DELAYS),
                topic=topic,
            )
            for i in range(records_per_log)
        ]
        return records + records[::10] + records[5:6] * (records_per_log // 2)

    def generate_raw_value() -> bytes:
        return rng.choice(RAW_VALUES)

    log_specs = {
        "text_lines": (generate_line, ["feed"]),
        "color_votes": (
            lambda: rng.choice(VOTE_TEMPLATES).format(rng.choice(USERS)),
            ["kiosk"],
        ),
        "bank_transactions": (generate_transaction, USERS),
        "user_purchases": (generate_purchase, [*USERS, "guest"]),
        "user_profiles": (lambda: rng.choice(PROFILES), USERS),
    }
    for name, (value_factory, keys) in log_specs.items():
        _write(archive_dir, name, generate_log(name, value_factory, keys))
    _write(
        archive_dir,
        "wire_records",
        generate_log("a", generate_raw_value, [b"\xff"])
        + generate_log("b/c", generate_raw_value, [b"k"]),
        WIRE_SCHEMA,
    )

    documents = [
        {
            "doc_id": i,
            "text": rng.choice([generate_line(), generate_line(), None]),
            "lang": rng.choice(["", None]),
        }
        for i in range(records_per_log)
    ]
    _write(
        archive_dir, "documents", documents, "doc_id bigint, text string, lang string"
    )

    app_ids = (
        "word_counter",
        "color_counter",
        "balance_keeper",
        "purchase_enricher",
        "audit_reader",
    )
    subscriptions = [
        *zip(app_ids, log_specs),
        ("audit_reader", "text_lines"),
        ("audit_reader", "gone"),
    ]
    columns = ("app_id", "topic", "partition_no", "next_offset", "committed_at")
    commits = [
        dict(zip(columns, (app_id, topic, partition, offset + i, START)))
        for i, (app_id, topic) in enumerate(subscriptions)
        for partition, offset in ((0, 100), (1 + i % 2, 2**60), (9, 5))
    ]
    _write(archive_dir, "committed_offsets", commits, COMMITS_SCHEMA)
    return str(archive_dir)


def _write(archive_dir: Path, table_name: str, rows: list[dict], *schema: str) -> None:
    rows = random.Random(0).sample(rows, len(rows))
    for part in range(3):
        write_rows(
            archive_dir / f"{table_name}.parquet" / f"{part}.parquet",
            rows[part::3],
            *schema,
        )
