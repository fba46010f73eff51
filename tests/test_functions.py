"""Edge-case tests for column expressions."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tapsift.functions import network, text, time
from tapsift.functions.statistics import argmax_name, shannon_entropy
from tests.support import make_df, packet, make_packet_df, settings


def assert_column_function(spark, column_fn, data_type, cases):
    df = make_df(spark, [(value,) for value in cases], f"x {data_type}")
    assert dict(df.select("x", column_fn(F.col("x"))).collect()) == cases


def test_size_bins_truncate_toward_zero_and_do_not_overflow(spark):
    cases = {
        0: 100,
        99: 100,
        100: 200,
        1500: 1600,
        -1: 100,
        -100: 0,
        2**31 - 1: 2_147_483_700,
    }
    assert_column_function(spark, network.size_bin, "int", cases | {None: None})


def test_parse_int_accepts_only_ascii_int32_strings(spark):
    valid = {
        "60": 60,
        "+60": 60,
        "0060": 60,
        "-2147483648": -(2**31),
        "0" * 40 + "7": 7,
    }
    invalid = [
        "",
        " 60",
        "60 ",
        "60\n",
        "60\u2028",
        "6.0",
        "1e3",
        "2147483648",
        "٦٠",
        "+",
        None,
    ]
    assert_column_function(
        spark, text.parse_int, "string", valid | dict.fromkeys(invalid)
    )


def test_count_and_entropy_parsers_accept_only_their_storage_formats(spark):
    invalid = dict.fromkeys(
        ["", "NaN", "-1", "-1.0", " 1.0", "1.0E4", "1.0d", "9" * 19, None]
    )
    assert_column_function(
        spark,
        text.parse_count,
        "string",
        {"007": 7, "9" * 18: 10**18 - 1, "1.0": None} | invalid,
    )
    assert_column_function(
        spark,
        text.parse_entropy,
        "string",
        {"0.0": 0.0, "7.5E-4": 7.5e-4, "3": None} | invalid,
    )


def test_trim_control_strips_only_c0_controls_and_ascii_spaces(spark):
    cases = {
        "\x00 a b\x1f\t": "a b",
        " \r": "",
        "\xa0é\u2003": "\xa0é\u2003",
        "\x7f": "\x7f",
    }
    assert_column_function(spark, text.trim_control, "string", cases)


def test_ipv4_conversion_accepts_only_canonical_addresses(spark):
    valid = {"0.0.0.0": 0, "10.0.1.2": 0x0A000102, "255.255.255.255": 2**32 - 1}
    invalid = [
        "256.0.0.1",
        "01.2.3.4",
        "1.2.3",
        "1.2.3.4.5",
        " 1.2.3.4",
        "1.2.3.4\n",
        "::1",
        "",
        None,
    ]
    assert_column_function(
        spark, network.ipv4_number, "string", valid | dict.fromkeys(invalid)
    )
    assert_column_function(
        spark,
        network.ipv4_text,
        "long",
        {ip_int: ip_str for ip_str, ip_int in valid.items()},
    )


def test_ipv4_network_masks_by_prefix_length(spark):
    cases = {32: 0xFA0B0C0D, 28: 0xFA0B0C00, 8: 0xFA000000, 0: 0}
    assert_column_function(
        spark,
        lambda prefix_length: network.ipv4_network(F.lit(0xFA0B0C0D), prefix_length),
        "int",
        cases,
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_arithmetic_ignores_session_time_zone(spark, zone):
    in_dst_gap = datetime(2025, 3, 9, 2, 30, 7)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    expected_hours = {
        in_dst_gap: datetime(2025, 3, 9, 2),
        before_epoch: datetime(1969, 12, 31, 23),
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_column_function(
            spark,
            lambda x: time.floor_time(x, time.HOUR),
            "timestamp_ntz",
            expected_hours,
        )
        assert_column_function(
            spark, time.epoch_micros, "timestamp_ntz", {before_epoch: -1}
        )
        assert_column_function(
            spark, time.minute_label, "timestamp_ntz", {in_dst_gap: "2025-03-09 02:30"}
        )


def test_parse_minute_label_requires_valid_timestamp_and_exact_format(spark):
    valid = {"2024-02-29 23:59": datetime(2024, 2, 29, 23, 59)}
    invalid = [
        "2025-02-29 10:00",
        "2025-03-03 24:00",
        "2025-3-3 22:07",
        "2025-03-03 22:07:00",
        "22:07",
    ]
    assert_column_function(
        spark,
        time.parse_minute_label,
        "string",
        valid | dict.fromkeys([*invalid, "", None]),
    )


def test_packet_is_late_only_when_delay_exceeds_allowed_lateness(spark):
    packets_df = make_packet_df(
        spark, [packet(0, delay=delay) for delay in (-5, 300, 300.000001)]
    )
    assert [
        is_late for (is_late,) in packets_df.select(network.is_late()).collect()
    ] == [False, False, True]


@pytest.mark.parametrize(
    ("weights", "expected"),
    [
        ([], 0.0),
        ([None], 0.0),
        ([49], 0.0),
        ([3, 3, 3, None], pytest.approx(math.log(3))),
    ],
)
def test_shannon_entropy_of_weights(spark, weights, expected):
    counts_df = make_df(spark, [(weight,) for weight in weights], "n long")
    assert counts_df.agg(shannon_entropy(F.col("n"))).first()[0] == expected


def test_argmax_name_returns_first_name_for_ties_within_float_tolerance(spark):
    values = {"low": F.lit(0.1), "first": F.lit(0.3), "noisy": F.lit(0.1 + 0.2)}
    assert spark.range(1).select(argmax_name(values)).first()[0] == "first"
