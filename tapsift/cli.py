"""Find anomalous periods in network traffic from the entropy of addresses, ports and sizes."""

import argparse
import inspect
import tempfile
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapsift.errors import InputError
from tapsift.operators.ranking import DEFAULT_TOP_K
from tapsift.plans import detection, ingest
from tapsift.queries import get_query_catalogue
from tapsift.queries.settings import get_jdbc_properties
from tapsift.session import build_session
from tapsift.sources.feed import follow_packets
from tapsift.sources.packet_log import follow_packet_log
from tapsift.sources.sinks import FolderSink, JdbcSink, Sink
from tapsift.streaming.archive import PacketArchive
from tapsift.streaming.job import StreamJob
from tapsift.streaming.logs import DeliveredLogReports, RotatingLogReports
from tapsift.streaming.scoring import HourlyTopAnomalies, SensorScores
from tapsift.streaming.settled import HostAlerts, LiveEntropyProfile
from tapsift.streaming.volume import LiveVolume
from tapsift.workspace import set_local_root, materialise_to_parquet

Arguments = argparse.Namespace

_MAX_DISPLAY_ROWS = 50

_OPTIONS = {
    "input": {"help": "the file or folder to read"},
    "--host": {"required": True, "help": "the monitored address"},
    "--hosts": {
        "required": True,
        "help": "a Parquet watch list with the column host_ip",
    },
    "--top": {
        "type": int,
        "default": DEFAULT_TOP_K,
        "help": "how many buckets to report",
    },
    "--width": {"type": int, "default": 1, "help": "the bucket width in seconds"},
    "--strict": {"action": "store_true", "help": "fail on an invalid line"},
    "--keep-last": {
        "action": "store_true",
        "help": "keep the last bucket, which may be cut short",
    },
    "--bucketing": {
        "choices": ("run", "label"),
        "default": "run",
        "help": "a bucket per run of equal time labels, or per distinct label",
    },
    "--jdbc-driver": {
        "metavar": "CLASS",
        "help": "the JDBC class, if the URL does not imply it",
    },
    "--jdbc-schema": {
        "metavar": "NAME",
        "help": "the database schema that holds the tables",
    },
    "--jdbc-table": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("REPORT", "NAME"),
        "help": "the database's own name for a report table; may be repeated",
    },
    "--jdbc-unstaged": {
        "action": "store_true",
        "help": "insert directly, which needs no right to create or drop tables",
    },
    "--train-on": {
        "required": True,
        "help": "a packet table to fit the model to on first start",
    },
    "--trained-until": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "the UTC time at which training ends and scoring begins",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_query_catalogue().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return
    spark = SparkSession.getActiveSession() or build_session()
    set_local_root(tempfile.gettempdir())
    try:
        result = args.run(spark, args)
    except InputError as error:
        raise SystemExit(f"tapsift: {error}") from error
    if isinstance(result, StreamJob):
        result = _run_stream_job(result, args.read_feed(spark, args.input), args)
    result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _detect_log(spark: SparkSession, args: Arguments) -> DataFrame:
    """Find the most anomalous buckets of text logs, read as one, and append the four reports."""
    return detection.run_log_detection(
        spark,
        args.input,
        args.host,
        _build_sink(args),
        k=args.top,
        strict=args.strict,
        bucketing=args.bucketing,
        drop_last=not args.keep_last,
    ).top.select("place", "bucket", "packet_time", "pca_d1", "pca_d2", "score")


def _detect_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run strict detection on every log file with its own model."""
    top = detection.run_detection_per_file(
        spark, args.input, args.host, _build_sink(args), args.top
    ).top
    return top.select("file_name", "place", "packet_time", "score").orderBy(
        "file_name", "place"
    )


def _detect_table(spark: SparkSession, args: Arguments) -> DataFrame:
    """Find the most anomalous buckets of a Parquet packet table and append the four reports."""
    packets = spark.read.parquet(args.input)
    return detection.run_table_detection(
        packets,
        args.host,
        _build_sink(args),
        args.width,
        args.top,
        drop_last=not args.keep_last,
    ).top.select("place", "bucket_start", "pca_d1", "pca_d2", "score", "packets")


def _detect_hosts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Find the most anomalous minutes of every monitored host in a Parquet packet table."""
    packets = spark.read.parquet(args.input)
    hosts = spark.read.parquet(args.hosts)
    top = detection.run_detection_per_host(
        packets, hosts, _build_sink(args), k=args.top
    )
    return top.orderBy("host_ip", "place")


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load text logs into a typed table and a quarantine."""
    lines = ingest.ingest_log(spark, args.input, _build_sink(args), args.strict)
    return lines.groupBy("file_name", "reject_reason").count().orderBy("file_name")


def _archive(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append the trimmed fields of every logged packet to the raw archive."""
    return ingest.archive_log(spark, args.input, _build_sink(args))


def _validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check text logs, and show first those that strict detection would refuse."""
    return ingest.validate_logs(spark, args.input, args.top).orderBy(
        "accepted", "file_name"
    )


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query on a folder of tables."""
    result = get_query_catalogue()[args.name](spark, args.input)
    return materialise_to_parquet(result, args.output) if args.output else result


def _follow_log(spark: SparkSession, args: Arguments) -> StreamJob:
    """Report on a rotating log as its files appear."""
    return RotatingLogReports(spark, args.output, args.host)


def _follow_deliveries(spark: SparkSession, args: Arguments) -> StreamJob:
    """Report on each delivered log file that no earlier run has finished."""
    return DeliveredLogReports(spark, args.output, args.host)


def _follow_archive(spark: SparkSession, args: Arguments) -> StreamJob:
    """Archive each packet of a feed once."""
    return PacketArchive(spark, args.output)


def _follow_volume(spark: SparkSession, args: Arguments) -> StreamJob:
    """Keep the traffic table of a feed current."""
    return LiveVolume(spark, args.output, args.width)


def _follow_entropy(spark: SparkSession, args: Arguments) -> StreamJob:
    """Append the entropies of a feed's buckets as they become final."""
    return LiveEntropyProfile(spark, args.output, args.host, args.width)


def _follow_alerts(spark: SparkSession, args: Arguments) -> StreamJob:
    """Alert when a monitored host's source entropy departs from its level."""
    return HostAlerts(spark, args.output, spark.read.parquet(args.hosts))


def _follow_scores(spark: SparkSession, args: Arguments) -> StreamJob:
    """Score each sensor's minutes of a feed with a model fitted beforehand."""
    job = SensorScores(spark, args.output, args.host, args.trained_until)
    if not job.is_trained():
        job.train(spark.read.parquet(args.train_on))
    return job


def _follow_top(spark: SparkSession, args: Arguments) -> StreamJob:
    """Publish a feed's most anomalous seconds at every full hour."""
    return HourlyTopAnomalies(spark, args.output, args.host, args.top)


def _run_stream_job(job: StreamJob, feed: DataFrame, args: Arguments) -> DataFrame:
    if args.finish:
        return job.finish(feed)
    if args.interval:
        job.start(feed, args.interval).awaitTermination()
    else:
        job.catch_up(feed)
    return job.results()


def _build_sink(args: Arguments) -> Sink:
    if not args.jdbc_url:
        return FolderSink(args.output)
    return JdbcSink(
        args.jdbc_url,
        get_jdbc_properties(args.jdbc_driver),
        staged=not args.jdbc_unstaged,
        schema=args.jdbc_schema,
        table_names=dict(args.jdbc_table),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tapsift", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(run: Callable, *options: str) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for option in options:
            added.add_argument(option, **_OPTIONS[option])
        return added

    def batch_job(run: Callable, *options: str) -> None:
        database = (option for option in _OPTIONS if option.startswith("--jdbc-"))
        added = command(run, "input", *options, *database)
        destination = added.add_mutually_exclusive_group(required=True)
        destination.add_argument(
            "--output", help="the folder to append Parquet tables to"
        )
        destination.add_argument("--jdbc-url", help="the database to append to")

    def stream_job(run: Callable, read_feed: Callable, *options: str) -> None:
        added = command(run, "input", *options)
        added.set_defaults(read_feed=read_feed)
        added.add_argument(
            "--output", required=True, help="the folder for results and state"
        )
        mode = added.add_mutually_exclusive_group()
        mode.add_argument(
            "--interval", help="keep running, with a batch every e.g. '1 minute'"
        )
        mode.add_argument(
            "--finish", action="store_true", help="declare the input complete"
        )

    batch_job(_detect_log, "--host", "--top", "--strict", "--keep-last", "--bucketing")
    batch_job(_detect_files, "--host", "--top")
    batch_job(_detect_table, "--host", "--top", "--width", "--keep-last")
    batch_job(_detect_hosts, "--hosts", "--top")
    batch_job(_ingest, "--strict")
    batch_job(_archive)
    command(_validate, "input", "--top")
    stream_job(_follow_log, follow_packet_log, "--host")
    stream_job(_follow_deliveries, follow_packet_log, "--host")
    stream_job(_follow_archive, follow_packets)
    stream_job(_follow_volume, follow_packets, "--width")
    stream_job(_follow_entropy, follow_packets, "--host", "--width")
    stream_job(_follow_alerts, follow_packets, "--hosts")
    stream_job(
        _follow_scores, follow_packets, "--host", "--train-on", "--trained-until"
    )
    stream_job(_follow_top, follow_packets, "--host", "--top")

    query = command(_query)
    query.add_argument(
        "name",
        choices=get_query_catalogue(),
        metavar="name",
        help="see the command 'list'",
    )
    query.add_argument("input", help="the folder that holds the Parquet tables")
    query.add_argument("--output", help="a new folder to store the whole result in")
    commands.add_parser("list", help="List the named queries.")
    return parser
