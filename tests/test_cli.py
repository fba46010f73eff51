"""Tests for the command-line interface."""

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tapsift.cli import main
from tapsift.queries import get_query_catalogue
from tests.support import HOST, packet, make_packet_table, write_log
from tests.worked_example import LOG_LINES, make_example_packets


@pytest.fixture
def run(spark, tmp_path, capsys):
    write_log(tmp_path / "logs/night.log", LOG_LINES)
    (tmp_path / "packets.parquet").mkdir()
    packets = [*make_example_packets(), *map(packet, (60, 120, 180))]
    pq.write_table(make_packet_table(packets), tmp_path / "packets.parquet/0.parquet")
    pq.write_table(pa.table({"host_ip": [HOST]}), tmp_path / "hosts.parquet")

    def run_command(command: str) -> str:
        main([arg.replace("~", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        (f"detect-log ~/logs --host {HOST} --top 1 --strict", "1.885593"),
        (f"detect-files ~/logs --host {HOST}", "1.885593"),
        (
            f"detect-table ~/packets.parquet --host {HOST} --width 2 --keep-last",
            "22:00:02",
        ),
        ("detect-hosts ~/packets.parquet --hosts ~/hosts.parquet", "host_ip"),
        ("ingest ~/logs", "night.log|NULL         |21"),
        ("archive ~/logs", "packet_tcpflag"),
        (f"follow-log ~/logs --host {HOST}", "1720"),
        (f"follow-deliveries ~/logs --host {HOST}", "1720"),
        ("follow-archive ~/packets.parquet", "10.0.2.1"),
        ("follow-volume ~/packets.parquet", "1720"),
        (f"follow-entropy ~/packets.parquet --host {HOST} --finish", "1.386294"),
        (
            "follow-alerts ~/packets.parquet --hosts ~/hosts.parquet --finish",
            "22:01:00",
        ),
        (f"follow-top ~/packets.parquet --host {HOST} --finish", "23:00:00"),
        (
            f"follow-scores ~/packets.parquet --host {HOST} --train-on ~/packets.parquet "
            "--trained-until 2025-03-03T22:03",
            "22:03:00",
        ),
        ("query direction_volume ~", "1720"),
    ],
    ids=lambda value: value.split()[0],
)
def test_command_writes_output_and_prints_result(run, tmp_path, command, shown):
    assert shown in run(f"{command} --output ~/out")
    assert any((tmp_path / "out").rglob("*.parquet"))


def test_validate_prints_per_file_summary(run):
    assert "night.log|21" in run("validate ~/logs")


def test_list_prints_one_line_per_query(run):
    assert [line.split(": ")[0] for line in run("list").splitlines()] == list(
        get_query_catalogue()
    )


def test_output_destination_is_required(run):
    with pytest.raises(SystemExit):
        run(f"detect-log ~/logs --host {HOST}")


def test_invalid_input_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="tapsift: .* at least two buckets"):
        run(f"detect-table ~/packets.parquet --host {HOST} --width 3600 --output ~/out")
