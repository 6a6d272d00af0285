"""Edge case tests for column expressions."""

from datetime import date, datetime
from uuid import UUID

import pytest
from pyspark.sql.functions import array, col, lit

from slotcast.functions import naming, text, times
from slotcast.functions.arrays import id_set
from tests.support import parse_time, collect_records, table


@pytest.fixture
def evaluate(spark, configure):
    """Return an expression evaluator whose session time zone has a DST gap on 31 March."""
    configure("spark.sql.session.timeZone", "Europe/London")

    def apply(expression, data_type: str, *values) -> list:
        df = table(spark, f"x {data_type}", [(value,) for value in values])
        return [
            row["y"]
            for row in collect_records(df.select(expression(col("x")).alias("y")))
        ]

    return apply


def test_minute_of_day_parses_valid_times_and_rejects_invalid(evaluate):
    valid_times = {"09:00": 540, "9:05": 545, "23:59": 1439, "0:00": 0, None: 0}
    assert evaluate(times.minute_of_day, "string", *valid_times) == list(
        valid_times.values()
    )
    invalid_times = ("24:00", "9:5", "9.30", "", " 9:00", "9:00\n", "TBA", "09:00:00")
    assert set(evaluate(times.minute_of_day, "string", *invalid_times)) == {None}


def test_event_start_defaults_null_date_to_1900(evaluate):
    starts = evaluate(
        lambda day: times.event_start(day, lit(90)), "date", None, date(2024, 3, 31)
    )
    assert starts == [datetime(1900, 1, 1, 1, 30), parse_time("03-31 01:30")]


def test_to_utc_handles_dst_transitions(evaluate):
    local = (
        parse_time("03-31 00:30"),
        parse_time("03-31 01:30"),
        parse_time("03-31 02:30"),
        parse_time("10-27 01:30"),
        None,
    )
    utc = [
        parse_time("03-31 00:30"),
        parse_time("03-31 01:30"),
        parse_time("03-31 01:30"),
        parse_time("10-27 00:30"),
        None,
    ]
    assert evaluate(times.to_utc, "timestamp_ntz", *local) == utc


def test_timestamps_in_session_dst_gap_are_preserved(evaluate):
    def apply_time_functions(timestamp):
        return array(
            times.format_day_first(
                times.parse_day_first(times.format_day_first(timestamp))
            ),
            times.floor_to_minutes(timestamp, 30).cast("string"),
            times.seconds_between(times.midnight(timestamp), timestamp).cast("string"),
            times.week_start(timestamp).cast("string"),
        )

    assert evaluate(
        apply_time_functions, "timestamp_ntz", parse_time("03-31 01:45:10.25")
    ) == [["31/03/2024 01:45:10", "2024-03-31 01:30:00", "6310.250000", "2024-03-25"]]


def test_parse_day_first_is_strict(evaluate):
    texts = (
        "02/03/2024 09:00:00",
        "30/02/2024 09:00:00",
        "2/3/2024 09:00:00",
        "02/03/2024 24:00:00",
    )
    assert evaluate(times.parse_day_first, "string", *texts) == [
        parse_time("03-02 09:00"),
        None,
        None,
        None,
    ]


def test_name_and_code_keys_are_normalized_differently(evaluate):
    padded = "\N{EM SPACE}\tCafÉ 1\N{NO-BREAK SPACE} "
    assert evaluate(text.name_key, "string", padded, " ", None) == ["café 1", "", None]
    assert evaluate(text.code_key, "string", " lec\t  ") == [" LEC\t"]


def test_split_list_and_id_set_drop_empty_items(evaluate):
    assert evaluate(text.split_list, "string", ", A", "a ,\t,b c, ", "") == [
        ["A"],
        ["a", "b c"],
        [],
    ]
    assert evaluate(id_set, "array<string>", ["b", None, "a", "b"], None) == [
        ["a", "b"],
        [],
    ]


def test_recording_name_formats_null_part_as_empty(evaluate):
    start = times.timestamp_literal(parse_time("04-09 09:00"))
    names = evaluate(
        lambda room: naming.recording_name(lit("M1"), room, start), "string", None
    )
    assert names == ["M1 -  - 09/04/2024 09:00:00"]


def test_stable_id_distinguishes_composite_keys(evaluate):
    keys = (["a", "bc"], ["ab", "c"], ["a", None], [None, "a"], ["a", "bc"])
    ids = evaluate(
        lambda key: naming.stable_id("thing", key[0], key[1]), "array<string>", *keys
    )
    assert ids[0] == ids[-1] and len(set(ids)) == 4
    assert all(str(UUID(id_)) == id_ for id_ in ids)
