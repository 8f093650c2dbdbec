import hashlib
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import col, convert_timezone, explode, expr, lit, sequence
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from rowtrail import DimensionSpec, SnapshotSpec
from rowtrail.functions import compare, keys, times
from rowtrail.functions.parsing import parse_text
from rowtrail.functions.types import widen_schema
from tests.samples import override_spark_conf, table

pytestmark = pytest.mark.usefixtures("spark")

BIGINTS = st.integers(-(2**63), 2**63 - 1)


def values(schema, rows, expression):
    return [value for (value,) in table(schema, rows).select(expression).collect()]


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Lord_Howe"])
def test_timestamps_in_dst_gap_are_independent_of_session_time_zone(spark, zone):
    time_col = col("time")
    with override_spark_conf(spark, {"spark.sql.session.timeZone": zone}):
        result_df = table(
            "time TIMESTAMP_NTZ", [(datetime(2023, 3, 12, 2, 30, 7, 250000),)]
        ).select(
            times.format_timestamp(time_col),
            times.format_timestamp_micros(time_col),
            times.format_compact_timestamp(time_col),
            times.start_of_hour(time_col),
            times.end_of_week(time_col),
            times.ceil_to_date(time_col),
            times.seconds_between(
                times.timestamp_literal(datetime(2023, 3, 12)), time_col
            ),
            times.to_local_time(time_col, "America/Montreal"),
        )
        assert tuple(result_df.first()) == (
            "2023-03-12 02:30:07.25",
            "2023-03-12 02:30:07.250000",
            "20230312023007",
            datetime(2023, 3, 12, 2),
            datetime(2023, 3, 13),
            date(2023, 3, 13),
            Decimal("9007.25"),
            datetime(2023, 3, 11, 21, 30, 7, 250000),
        )


def test_monday_midnight_ceils_to_same_date_and_starts_new_week():
    rows = [(datetime(2023, 3, 13),)]
    time_col = col("time")
    assert values("time TIMESTAMP_NTZ", rows, times.ceil_to_date(time_col)) == [
        date(2023, 3, 13)
    ]
    assert values("time TIMESTAMP_NTZ", rows, times.end_of_week(time_col)) == [
        datetime(2023, 3, 20)
    ]


def test_run_timestamp_is_naive_utc():
    assert times.resolve_run_timestamp(
        datetime(2023, 3, 1, 7, tzinfo=timezone(timedelta(hours=-5)))
    ) == datetime(2023, 3, 1, 12)
    assert abs(
        times.resolve_run_timestamp() - datetime.now(UTC).replace(tzinfo=None)
    ) < timedelta(minutes=1)


@examples(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.datetimes(datetime(1980, 1, 1), datetime(2024, 12, 31)), min_size=20)
)
def test_version_key_uses_local_time_with_second_precision(timestamps):
    zone = "America/Montreal"
    rows = [(7, ts) for ts in timestamps]
    expected = [
        f"7-{ts.replace(tzinfo=UTC).astimezone(ZoneInfo(zone)):%Y%m%d%H%M%S}"
        for ts in timestamps
    ]
    assert (
        values(
            "id INT, at TIMESTAMP_NTZ", rows, keys.version_key(["id"], col("at"), zone)
        )
        == expected
    )


@pytest.mark.parametrize("zone", ["America/Montreal", "Asia/Kathmandu"])
def test_to_local_time_matches_convert_timezone_to_the_microsecond_in_any_year(
    spark, zone
):
    step = expr("INTERVAL '1' SECOND * 31536017 + INTERVAL 123457 MICROSECONDS")
    start = times.timestamp_literal(datetime(1, 1, 2))
    end = times.timestamp_literal(times.FAR_FUTURE)
    timestamps_df = spark.range(1).select(
        explode(sequence(start, end, step)).alias("utc")
    )
    expected = convert_timezone(lit("UTC"), lit(zone), "utc")
    assert timestamps_df.filter(
        compare.differs(times.to_local_time("utc", zone), expected)
    ).isEmpty()


def test_version_key_is_null_if_any_component_is_null():
    rows = [(None, datetime(2023, 1, 1)), (1, None)]
    assert values(
        "id INT, at TIMESTAMP_NTZ", rows, keys.version_key(["id"], col("at"), "UTC")
    ) == [None, None]


def test_fingerprint_distinguishes_null_from_empty_string():
    rows = [("é", Decimal("-0.50")), ("", None), (None, None)]
    actual = values("a STRING, b DECIMAL(12,2)", rows, keys.fingerprint(["a", "b"]))
    assert actual == [md5("é--0.50"), md5("-_null_"), md5("_null_-_null_")]


@examples(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(BIGINTS, BIGINTS), min_size=20))
def test_drift_check_is_exact_across_bigint_range(pairs):
    pairs = [
        *pairs,
        (100, 110),
        (100, 111),
        (-100, -90),
        (0, 1),
        (-(2**63), 2**63 - 1),
        (10**18, 11 * 10**17 + 1),
    ]
    actual = values(
        "old BIGINT, new BIGINT",
        pairs,
        compare.exceeds_drift_threshold(col("old"), col("new"), 10),
    )
    assert actual == [abs(new - old) * 10 > abs(old) for old, new in pairs]


def test_change_to_or_from_null_exceeds_drift_threshold():
    rows = [(None, 1), (1, None), (None, None)]
    assert values(
        "old INT, new INT",
        rows,
        compare.exceeds_drift_threshold(col("old"), col("new"), 10),
    ) == [True, True, False]


def test_normalize_text_only_trims_spaces_and_lowercases_ascii():
    assert values(
        "s STRING", [("  PAID ",), ("\tÉTÉ",)], compare.normalize_text("s")
    ) == ["paid", "\tÉtÉ"]


def test_integers_are_parsed_strictly():
    # Synthetic malformed input.
    invalid = ["", "1.0", "1e5", "１２", "1\n", "\t1", "+", str(2**63)]
    cases = {" +007 ": 7, str(-(2**63)): -(2**63), **dict.fromkeys(invalid)}
    assert values("t STRING", zip(cases), parse_text(col("t"), LongType())) == list(
        cases.values()
    )


def test_timestamps_are_parsed_strictly():
    # Synthetic malformed input.
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2023-3-7",
        "2023-03",
        "today",
        "2023-03-01T01:00:00",
        "2023-03-01 01:00",
    ]
    invalid += [
        "2023-03-01 24:00:00",
        "2023-03-01 01:00:00Z",
        "2023-03-01 01:00:00.1234567",
        "2023-03-01\n",
    ]
    cases = {
        " 2024-02-29 ": "2024-02-29 00:00:00",
        "1582-10-10 02:30:00.50": "1582-10-10 02:30:00.5",
        "9999-12-31 23:59:59.999": "9999-12-31 23:59:59.999",
        **dict.fromkeys(invalid),
    }
    parsed_col = parse_text(col("t"), TimestampNTZType()).cast("string")
    assert values("t STRING", zip(cases), parsed_col) == list(cases.values())


@pytest.mark.parametrize(
    "declare",
    [
        lambda: SnapshotSpec(key="id", tracked=["status"]),
        lambda: SnapshotSpec(key=["id"], tracked=[]),
        lambda: SnapshotSpec(
            key=["id"], tracked=["status"], open_end=datetime(2999, 1, 1)
        ),
        lambda: DimensionSpec("offer", key=["id"], type2=["price"], type1=["PRICE"]),
    ],
)
def test_invalid_specs_are_rejected(declare):
    with pytest.raises(ValueError):
        declare()


@pytest.mark.parametrize(
    ("stored", "given", "widened"),
    [
        ("INT", "BIGINT", "BIGINT"),
        ("BIGINT", "INT", "BIGINT"),
        ("DECIMAL(12,2)", "DECIMAL(8,4)", "DECIMAL(14,4)"),
        ("INT", "DECIMAL(3,1)", "DECIMAL(11,1)"),
        ("DATE", "TIMESTAMP_NTZ", "TIMESTAMP_NTZ"),
        ("STRING", "VOID", "STRING"),
        (
            "MAP<INT, ARRAY<FLOAT>>",
            "MAP<INT, ARRAY<DOUBLE>>",
            "MAP<INT, ARRAY<DOUBLE>>",
        ),
        (
            "STRUCT<a: INT, b: INT>",
            "STRUCT<c: INT, A: BIGINT>",
            "STRUCT<a: BIGINT, b: INT, c: INT>",
        ),
        ("BIGINT", "DOUBLE", None),
        ("DECIMAL(38,0)", "DECIMAL(2,1)", None),
        ("INT", "STRING", None),
    ],
)
def test_widen_schema_allows_only_lossless_widening(spark, stored, given, widened):
    schemas = StructType.fromDDL(f"x {stored}"), StructType.fromDDL(
        f"X {given}, other INT"
    )
    if widened:
        assert widen_schema(*schemas) == StructType.fromDDL(f"x {widened}")
    else:
        with pytest.raises(TypeError, match="cannot be widened"):
            widen_schema(*schemas)
