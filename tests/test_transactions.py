"""Test the transaction parser against Python's JSON parser. All payloads are synthetic."""

import json
import random
import re
from datetime import UTC, datetime
from decimal import Decimal

from logtally.domain.transactions import (
    MALFORMED_STATUSES,
    filter_possibly_malformed,
    parse_transactions,
)
from tests.support import (
    START,
    create_records_df,
    make_transaction_payload,
    record,
    collect_sorted_rows,
)

DECIMAL_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
TIME = '"2024-03-01T00:00:00Z"'
AMOUNTS = [
    *(
        "7",
        "-0",
        "-12.9",
        "1e2",
        "25E-1",
        "9223372036854775807",
        "-9223372036854775809",
        "1e400",
    ),
    *("9007199254740993.0", "07", "+1", "1.", ".5", "NaN", "Infinity", "True"),
    *("true", "false", "null", "[3]", '{"amount":3}'),
    *(
        '"8"',
        '" -1.5e1 "',
        '"true"',
        '"n/a"',
        '""',
        '"\\u0034\\u0032"',
        '"1,000"',
        '"5\\n"',
    ),
]
TIMES = [
    *(TIME, TIME, '"1969-07-20T20:17:40.123456789Z"', '"2024-03-01T00:00:00\\u005a"'),
    *(
        '"2024-02-30T00:00:00Z"',
        '"2024-03-01T00:00:00"',
        "1709251200",
        "null",
        f"[{TIME}]",
    ),
]
OTHER_FIELDS = [
    '"Amount":1',
    '"\\u0061mount":2.5',
    '"_unparsed":"x"',
    '"memo":"\\"amount\\":5, \\"time\\":1}"',
    '"x\\"amount":6',
    f'"inner":{{"amount":9,"time":{TIME}}}',
    '"list":[1,{"a":[]},"]"]',
]


def expected_outcome(value: str) -> tuple:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        fields = json.loads(
            value,
            parse_float=Decimal,
            parse_int=Decimal,
            parse_constant=reject_constant,
        )
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return "bad_json", None, None
    if "amount" not in fields:
        return "no_amount", None, None
    time = expected_time(fields.get("time"))
    return (
        ("ok", expected_amount(fields["amount"]), time)
        if time
        else ("bad_time", None, None)
    )


def expected_time(text) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d:\d\d(\.\d{1,9})?Z", str(text)
    ):
        return None
    try:
        time = datetime.fromisoformat(text)
    except ValueError:
        return None
    return time.replace(microsecond=time.microsecond // 1000 * 1000)


def expected_amount(amount) -> int:
    if isinstance(amount, str) and re.fullmatch(DECIMAL_PATTERN, amount):
        amount = Decimal(amount)
    if isinstance(amount, Decimal):
        return int(amount) if -(2**63) - 1 < amount < 2**63 else 0
    return int(amount is True)


def random_payload(rng: random.Random) -> str:
    if rng.random() < 0.3:
        value = make_transaction_payload(
            rng.randrange(-99, 99), "2024-03-01T10:20:30.456Z"
        )
    else:
        fields = [
            f'"amount"{rng.choice([":", " : "])}{x}' for x in rng.sample(AMOUNTS, 2)
        ]
        fields += [f'"time":{time}' for time in rng.sample(TIMES, 2)] + rng.sample(
            OTHER_FIELDS, 2
        )
        value = (
            "{"
            + rng.choice([",", " ,\n\t"]).join(rng.sample(fields, rng.randrange(7)))
            + "}"
        )
    for _ in range(rng.choice([0, 0, 1, 1, 2])):
        position = rng.choice([0, len(value), *rng.choices(range(len(value) + 1), k=4)])
        mutation = rng.choice([*"{}[],:\"'\\ \n\x0c\x00\ufeff/0e.-x", "", "{}", "]["])
        value = value[:position] + mutation + value[position + rng.randrange(2) :]
    return value


def collect_outcomes(spark, values: list[str]) -> dict[str, tuple]:
    records_df = create_records_df(
        spark, (record(offset, value, key="k") for offset, value in enumerate(values))
    )
    parsed_df = parse_transactions(records_df.repartition(4))
    rows = collect_sorted_rows(parsed_df, "msg_value", "status", "amount", "txn_time")
    return {row[0]: row[1:] for row in rows}


def test_matches_strict_json_parser_on_random_payloads(spark):
    rng = random.Random(2)
    values = sorted({random_payload(rng) for _ in range(30_000)})
    actual = collect_outcomes(spark, values)
    assert {status for status, _, _ in actual.values()} == {"ok", *MALFORMED_STATUSES}
    mismatches = [
        (value, actual[value])
        for value in values
        if actual[value] != expected_outcome(value)
    ]
    assert sorted(mismatches, key=lambda case: len(case[0])) == []


def test_payload_must_be_single_json_object(spark):
    payload = make_transaction_payload(1)
    values = [
        "",
        " ",
        "null",
        "5",
        "[]",
        f"[{payload}]",
        payload + payload,
        f"{payload},1",
        f"{payload}]",
        "}",
    ]
    assert {status for status, _, _ in collect_outcomes(spark, values).values()} == {
        "bad_json"
    }


def test_parses_very_long_fields(spark):
    long_name = make_transaction_payload(3).replace("someone", "n" * 2_000_000)
    long_memo = make_transaction_payload(3).replace(
        "someone", '\\"quoted\\" ' * 200_000
    )
    assert set(collect_outcomes(spark, [long_name, long_memo]).values()) == {
        ("ok", 3, START)
    }


def test_skips_records_with_null_key_or_value(spark):
    records_df = create_records_df(
        spark,
        [
            record(0, make_transaction_payload(1)),
            record(1, None, "k"),
            record(2, make_transaction_payload(1), ""),
        ],
    )
    assert collect_sorted_rows(
        parse_transactions(records_df), "log_offset", "customer", "status", "amount"
    ) == [
        (0, None, "skipped", None),
        (1, "k", "skipped", None),
        (2, "", "ok", 1),
    ]


def test_repair_times_converts_to_utc(spark):
    records_df = create_records_df(
        spark,
        [record(0, make_transaction_payload(4, "2024-03-01T01:00:00+02:00"), "k")],
    )
    repaired_df = parse_transactions(records_df, repair_times=True)
    assert collect_sorted_rows(parse_transactions(records_df), "status") == [
        ("bad_time",)
    ]
    assert collect_sorted_rows(repaired_df, "amount", "txn_time") == [
        (4, datetime(2024, 2, 29, 23, tzinfo=UTC))
    ]


def test_filter_possibly_malformed_has_no_false_negatives(spark):
    rng = random.Random(3)
    values = {random_payload(rng) for _ in range(3_000)} | {
        make_transaction_payload(1, "2024-02-30T00:00:00Z")
    }
    records_df = create_records_df(
        spark, (record(offset, value, key="k") for offset, value in enumerate(values))
    )
    unflagged_values = values - {
        value
        for (value,) in collect_sorted_rows(
            filter_possibly_malformed(records_df), "msg_value"
        )
    }
    assert {expected_outcome(value)[0] for value in unflagged_values} == {"ok"}
