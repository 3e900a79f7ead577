import random
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from logtally.functions import instants, text, wire
from logtally.functions.json_values import whole_part
from logtally.sources.records import create_small_df


def evaluate(spark, column_fn, cases, data_type="string") -> dict:
    """Apply a column function to each key of `cases` and return the results keyed by input."""
    input_df = create_small_df(
        spark, [{"input": case} for case in cases], f"input {data_type}"
    )
    # The shuffle makes the function run in generated code rather than in the optimizer.
    table = (
        input_df.repartition(1)
        .withColumn("result", column_fn(F.col("input")))
        .toArrow()
    )
    return dict(zip(table["input"].to_pylist(), table["result"].to_pylist()))


def utc(*fields) -> datetime:
    return datetime(*fields, tzinfo=UTC)


def test_split_words_drops_only_trailing_empty_tokens(spark):
    cases = {
        None: None,
        "": [""],
        " ": None,
        "   ": None,
        " a": ["", "a"],
        "a  b  ": ["a", "", "b"],
        "a\tb\u00a0c, d \n": ["a\tb\u00a0c,", "d", "\n"],
    }
    assert evaluate(spark, text.split_words, cases) == cases


def test_last_token_skips_trailing_delimiters(spark):
    cases = {"a,b,c": "c", "a,b,,": "b", "a": "a", ",,": "", "a, ": " ", None: None}
    assert evaluate(spark, lambda value: text.last_token(value, ","), cases) == cases


def test_extract_field_returns_value_of_first_matching_key(spark):
    cases = {
        "city=a;tier=b": "a",
        "tier=é😀;city= a=b \n": " a=b \n",
        "city=;city=second": "",
        "old_city=a;city=b": "b",
        "tier=b;city=": "",
        "note=city=a": None,
        "tier=b; city=a": None,
        "tier=b\ncity=a": None,
        "City=a;city": None,
        "": None,
        None: None,
    }
    assert (
        evaluate(spark, lambda value: text.extract_field(value, "city"), cases) == cases
    )


def test_parse_instant_requires_valid_timestamp_with_z_suffix(spark):
    cases = {
        "2024-02-29T23:59:59Z": utc(2024, 2, 29, 23, 59, 59),
        "2024-03-01T00:00:00.999999999Z": utc(2024, 3, 1, 0, 0, 0, 999_000),
        "1969-12-31T23:59:59.9999Z": utc(1969, 12, 31, 23, 59, 59, 999_000),
        "2023-02-29T00:00:00Z": None,
        "2024-03-01T24:00:00Z": None,
        "2024-03-01T23:59:60Z": None,
        "2024-03-01T00:00:00.Z": None,
        "2024-03-01T00:00:00.1234567890Z": None,
        "2024-03-01T00:00:00Z\n": None,
        "2024-03-01 00:00:00Z": None,
        "2024-03-01T00:00:00": None,
        "2024-03-01T00:00:00+00:00": None,
    }
    assert evaluate(spark, instants.parse_instant, cases) == cases


def test_lenient_parsing_accepts_offsets_up_to_18_hours_or_no_timezone(spark):
    cases = {
        "2024-03-01T00:00:00.1239": utc(2024, 3, 1, 0, 0, 0, 123_000),
        "2024-03-01T00:00:00+18:00": utc(2024, 2, 29, 6),
        "2024-03-01T00:00:00-05:30": utc(2024, 3, 1, 5, 30),
        "2024-03-01T00:00:00+18:01": None,
        "2024-03-01T00:00:00+0200": None,
        "2024-03-01": None,
    }
    assert evaluate(spark, instants.parse_instant_leniently, cases) == cases


def test_format_instant_uses_utc_and_omits_zero_fraction(spark):
    cases = {
        utc(1970, 1, 1): "1970-01-01T00:00:00Z",
        utc(2024, 3, 1, 23, 0, 10, 120_000): "2024-03-01T23:00:10.120Z",
        utc(1969, 12, 31, 23, 59, 59, 7_000): "1969-12-31T23:59:59.007Z",
        utc(9999, 12, 31, 23, 59, 59, 999_000): "9999-12-31T23:59:59.999Z",
    }
    assert evaluate(spark, instants.format_instant, cases, "timestamp") == cases


def test_date_and_hour_truncation_use_utc(spark):
    end_of_day = utc(2024, 3, 1, 23, 59, 59, 999_999)
    before_epoch = utc(1969, 12, 31, 23, 59, 59, 1)
    date_cases = {end_of_day: date(2024, 3, 1), before_epoch: date(1969, 12, 31)}
    hour_cases = {end_of_day: utc(2024, 3, 1, 23), before_epoch: utc(1969, 12, 31, 23)}
    assert evaluate(spark, instants.utc_date, date_cases, "timestamp") == date_cases
    assert (
        evaluate(spark, instants.interval_start, hour_cases, "timestamp") == hour_cases
    )


def test_whole_part_is_exact_up_to_64_bits(spark):
    cases = {
        "-2.9": -2,
        " +1.5e3 ": 1500,
        "0.99999999999999999999999999999999999999999": 0,
        "9007199254740993.5": 9007199254740993,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "0e99999999999": 0,
        "5e-99999999999": 0,
        "1e99999999999": None,
        "0x10": None,
        "NaN": None,
        ".": None,
        "": None,
    }
    assert evaluate(spark, whole_part, cases) == cases


def test_longs_serialize_as_eight_big_endian_bytes(spark):
    encoded = {
        n: n.to_bytes(8, "big", signed=True)
        for n in (0, 1, -1, 256, 2**63 - 1, -(2**63))
    }
    decoded = {data: number for number, data in encoded.items()}
    assert evaluate(spark, wire.encode_long, encoded, "bigint") == encoded
    assert evaluate(spark, wire.decode_long, decoded, "binary") == decoded


def test_decode_text_replaces_invalid_utf8_sequences(spark):
    # Synthetic data: random sequences of boundary values from the UTF-8 byte ranges.
    boundary_bytes = bytes.fromhex(
        "00417f808f909fa0bbbdbfc0c1c2dfe0e1ecedeeeff0f1f3f4f5ff"
    )
    rng = random.Random(1)
    samples = {
        bytes(rng.choices(boundary_bytes, k=rng.randrange(7))) for _ in range(20_000)
    }
    decoded = {data: data.decode("utf-8", "replace") for data in samples}
    malformed_flags = {data: decoded[data].encode() != data for data in samples} | {
        None: False
    }
    assert evaluate(spark, wire.decode_text, decoded, "binary") == decoded
    assert (
        evaluate(spark, wire.is_damaged_text, malformed_flags, "binary")
        == malformed_flags
    )
