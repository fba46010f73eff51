"""Synthetic test tables with deliberately corrupted values in every unconstrained column.

The data covers skew (a third of the packets in one second), hundreds of duplicates of one packet,
sparse sequence numbers, clocks that run ahead, timestamps in a daylight-saving gap, and file names
that need escaping.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tapsift.plans.reports import ENTROPY_REPORT, TRAFFIC_REPORT
from tests.support import HOST, at, packet, make_packet_table

HOSTS = [HOST, *(f"172.16.0.{octet}" for octet in range(1, 8))]
NIGHT_SECONDS = 4 * 3_600

_EDGE_CASE_ADDRESSES = [
    None,
    "",
    f" {HOST}",
    "01.0.0.1",
    "1.2.3.256",
    "1.2.3.4\u2028",
    "::1",
    "ô",
    "😀",
]
_EDGE_CASE_PORTS = [None, "", "0443", "https", "70000", '"80"', "80 "]
_EDGE_CASE_SIZES = [None, 0, -1, -100, -250, 2**31 - 1, -(2**31)]
_EDGE_CASE_LINES = [
    "",
    "\r",
    "\t",
    "time\tsrc\tdst\tsp\tdp\tflag\tbytes",
    "a b c 60",
    "x" + "\t" * 6,
]
_VALID_EDGE_CASE_BYTES = ["+60", "0060", "-5"]
_ALL_EDGE_CASE_BYTES = [
    *_VALID_EDGE_CASE_BYTES,
    " 60",
    "6.0",
    "2147483648",
    "60\x85",
    "٦٠",
    "2147483647",
    "0" * 30,
]
_EDGE_CASE_LABELS = [
    None,
    "",
    "23:41",
    "2025-02-30 10:00",
    "2025-03-03 24:00",
    "2025-3-3 22:07",
    "n/a",
]
_EDGE_CASE_NUMBERS = [None, "", "NaN", "-12", "1e5", " 7", "1" * 19, "7.5E-4", "3"]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write all tables to ``folder`` and return its path."""
    rng = random.Random(seed)
    sites = ["north", "north", "south", "", None, "Süd", "south", "silent"]
    traffic, entropy = _generate_report_histories(rng)
    tables = {
        "packets": _packets(rng),
        "packet_log": _to_shuffled_table(rng, _generate_log_rows(rng)),
        "monitored_hosts": pa.table({"host_ip": HOSTS, "site": sites}),
        "incidents": _to_shuffled_table(rng, _generate_incidents(rng)),
        "traffic_history": _to_shuffled_table(rng, traffic),
        "entropy_history": _to_shuffled_table(rng, entropy),
        "events": _to_shuffled_table(rng, _generate_events(rng)),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _maybe_edge_case(rng: random.Random, default, edge_cases: list, rate: float = 0.04):
    return rng.choice(edge_cases) if rng.random() < rate else default


def _to_shuffled_table(rng: random.Random, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rng.sample(rows, len(rows)))


def _random_address(rng: random.Random) -> str:
    return f"10.{rng.randrange(3)}.{rng.randrange(2) * 17}.{rng.randrange(40)}"


def _generate_background_packet(rng: random.Random, second: float) -> dict:
    endpoints = rng.sample(
        [_random_address(rng), rng.choice(HOSTS[:-1] + [HOST] * 3)], 2
    )
    return packet(
        second,
        _maybe_edge_case(rng, endpoints[0], _EDGE_CASE_ADDRESSES + HOSTS[:3]),
        _maybe_edge_case(rng, endpoints[1], _EDGE_CASE_ADDRESSES + HOSTS[:3]),
        src_port=_maybe_edge_case(
            rng, str(5_000 + rng.randrange(12)), _EDGE_CASE_PORTS
        ),
        dst_port=_maybe_edge_case(
            rng, rng.choice(["22", "53", "80", "443"]), _EDGE_CASE_PORTS
        ),
        tcp_flag=rng.choice(["S", "SA", "A", "PA", "s", "S ", None]),
        bytes=_maybe_edge_case(rng, rng.randrange(40, 700), _EDGE_CASE_SIZES),
        delay=_maybe_edge_case(
            rng, rng.randrange(1, 10), [-900, 0, 300, 300.000001, 2_500], 0.1
        ),
    )


def _packets(rng: random.Random) -> pa.Table:
    burst_starts = [rng.randrange(NIGHT_SECONDS // 20) * 20 for _ in range(420)]
    rows = [
        _generate_background_packet(
            rng, burst_start + rng.choice([0, 0.25, 0.999999, 1])
        )
        for burst_start in burst_starts
        for _ in range(rng.randrange(1, 14))
    ]
    for i in range(1_500):
        src_ip = f"{i % 200}.{i % 7}.0.{i % 251}"
        second = 7_300 + i / 2_000
        rows.append(packet(second, src_ip, tcp_flag="S"))
        if i % 9 == 0:
            ack_second = second + rng.choice([-0.001, 0, 4.9, 5, 5.000001])
            rows.append(packet(ack_second, src_ip, tcp_flag="A"))
    for scanner in range(6):
        for probe in range(16):
            dst_ip = f"10.9.{scanner + (probe == 0 and scanner != 3)}.{probe * (scanner != 5)}"
            port = str(probe if scanner > 3 else 22)
            src_ip = f"10.9.{scanner}.0"
            rows.append(
                packet(scanner * 600, src_ip, dst_ip, dst_port=port, tcp_flag="S")
            )
    rows += [packet(i * 9.5, "10.8.0.1", HOSTS[1]) for i in range(30)]
    rows += [packet(i * 9.499999, "10.8.0.2", HOSTS[1]) for i in range(30)]
    rows += [packet(None, bytes=size) for size in (None, 60)]
    for timestamp in (
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 58, 500_000),
    ):
        rows += [
            _generate_background_packet(rng, 100) | {"packet_time": timestamp}
            for _ in range(3)
        ]

    rows.sort(key=lambda row: row["loaded_at"])
    seq = -(2**40)
    for row in rows:
        seq += rng.choice([1, 1, 1, 2, 30_000, 2**33])
        row.update(seq=seq, sensor_id=rng.choice([1, 1, 1, 2, -3]))
    rows.append(packet(9_000, seq=seq + 1, sensor_id=8))
    rows += [
        packet(50 + offset, seq=seq + 2 + i, sensor_id=9)
        for i, offset in enumerate([0, 0.5, 4, 4])
    ]
    rows += rng.sample(rows, 60) + [rows[700]] * 400
    return make_packet_table(rng.sample(rows, len(rows)))


def _generate_log_rows(rng: random.Random) -> list[dict]:
    line_counts = {
        "a.log": 300,
        "a.log.1": 120,
        "a b+c%41": 150,
        "_B=[1].log": 90,
        "007": 4,
        "z": 1,
    }
    rows, timestamp = [], 0
    for file_name, line_count in sorted(line_counts.items()):
        is_dirty = file_name in ("a.log", "z")
        edge_case_bytes = _ALL_EDGE_CASE_BYTES if is_dirty else _VALID_EDGE_CASE_BYTES
        for line_no in range(1, line_count + 1):
            timestamp += line_no > 1 and rng.random() < 0.15
            fields = _generate_background_packet(rng, 0)
            line = "\t".join(
                [
                    _maybe_edge_case(
                        rng,
                        str(timestamp),
                        [str(timestamp - 2), f" {timestamp}\x01", ""],
                    ),
                    *(
                        fields[key] or ""
                        for key in ("src_ip", "dst_ip", "src_port", "dst_port")
                    ),
                    _maybe_edge_case(rng, "A", ["\x00A\x1f", ""]),
                    _maybe_edge_case(
                        rng, str(rng.randrange(900)), edge_case_bytes, 0.1
                    ),
                ]
            )
            line += _maybe_edge_case(rng, "", ["\r", "\textra\t", "\t\r"], 0.2)
            if is_dirty:
                line = _maybe_edge_case(
                    rng, line, _EDGE_CASE_LINES, 1 if file_name == "z" else 0.05
                )
            rows.append({"file_name": file_name, "line_no": line_no, "line": line})
    return rows


def _generate_incidents(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(60):
        start = at(rng.randrange(NIGHT_SECONDS // 20) * 20)
        end = start + timedelta(seconds=rng.choice([-30, 0, 60, 200, 400, 900]))
        rows.append(
            {
                "incident_id": i * 7 - 50,
                "host_ip": rng.choice([*HOSTS, "10.0.0.1"]),
                "started_at": start,
                "ended_at": _maybe_edge_case(
                    rng, end, [None, datetime(9999, 12, 31)], 0.1
                ),
                "kind": rng.choice(
                    ["benign", "benign", "Benign", "syn_flood", "", None]
                ),
            }
        )
    return rows


def _generate_report_histories(rng: random.Random) -> tuple[list[dict], list[dict]]:
    traffic, entropy = [], []
    for run in range(24):
        rate = 0.08 * (run % 3 == 0)
        key = {"run_id": run // 2, "host_ip": HOSTS[run % 5]}
        for minute in rng.sample(range(-20, 10), 14):
            label = f"{at(60 * minute):%Y-%m-%d %H:%M}"
            counts = {name: str(rng.randrange(120)) for name in TRAFFIC_REPORT.measures}
            entropies = {
                name: f"{rng.random() / 2:.2f}" for name in ENTROPY_REPORT.measures
            }
            reports = (
                (traffic, "bytes_time", counts),
                (entropy, "entropy_time", entropies),
            )
            for rows, time_column, measures in reports:
                if run != (4 if rows is traffic else 5):
                    dirty_measures = {
                        k: _maybe_edge_case(rng, v, _EDGE_CASE_NUMBERS, rate)
                        for k, v in measures.items()
                    }
                    row = (
                        key
                        | {
                            time_column: _maybe_edge_case(
                                rng, label, _EDGE_CASE_LABELS, rate
                            )
                        }
                        | dirty_measures
                    )
                    rows += [row] * _maybe_edge_case(rng, 1, [2, 3], 0.1 * (run % 2))
    return traffic, entropy


def _generate_events(rng: random.Random) -> list[dict]:
    edge_case_values = [
        None,
        float("nan"),
        float("inf"),
        -float("inf"),
        -0.0,
        -9.9,
        1e300,
        2e300,
    ]
    return [
        {
            "event_id": rng.randrange(500),
            "ts": _maybe_edge_case(
                rng, datetime(2024, 3, 9, 20) + timedelta(minutes=i), [None]
            ),
            "user_id": _maybe_edge_case(rng, rng.randrange(2 + i // 30), [None]),
            "event_type": rng.choice(["click", "view", "view", "", None]),
            "value": _maybe_edge_case(rng, rng.uniform(-30, 60), edge_case_values, 0.3),
            "props": _maybe_edge_case(rng, f'{{"k": {rng.randrange(9)}}}', [None, ""]),
        }
        for i in range(700)
    ]
