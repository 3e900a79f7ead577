from datetime import UTC, datetime

from logtally.sources.json_lines import export_topic, import_topic
from logtally.sources.store import load_table
from tests.support import create_records_df, record, collect_sorted_rows

VALUES = [
    None,
    "",
    "null",
    " padded ",
    'a "quote" \\ }',
    "two\r\nlines\u2028",
    "\x00\ufeff😀",
]


def test_round_trip_preserves_rows_and_quarantines_malformed_lines(spark, tmp_path):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 123_456, tzinfo=UTC)
    records = [
        record(2**40 + i, value, value, time=timestamp)
        for i, value in enumerate(VALUES)
    ]
    log_df = create_records_df(spark, records * 2)
    export_dir = tmp_path / "lines"
    quarantine_dir = str(tmp_path / "bad")
    export_topic(log_df, str(export_dir))

    # Synthetic data: malformed lines that simulate a corrupt export.
    malformed_lines = [
        '{"partition_no":3',
        "[]",
        "{}{}",
        "{'topic':'t'}",
        '{"log_offset":"x"}',
        "text",
    ]
    (export_dir / "damaged.json").write_text("\n".join(malformed_lines))

    assert collect_sorted_rows(
        import_topic(spark, str(export_dir), quarantine_dir)
    ) == collect_sorted_rows(log_df)
    expected = sorted(("damaged.json", line) for line in malformed_lines)
    assert collect_sorted_rows(load_table(spark, quarantine_dir)) == expected
