"""A synthetic log of 21 packets over eight seconds, with results derived from the definitions.

Second 0 is bidirectional traffic, 1 and 6 are single packets with tied scores, 2 is a flood, 3 is a
port scan, 4 is outbound only, 5 covers a size bin boundary and third-party traffic, and 7 is the
last bucket, which remains open.
"""

from tests.support import packet

_RAW_LOG = """\
10:00:00 10.0.0.1 192.0.2.1 5001 80 S 60
10:00:00 192.0.2.1 10.0.0.1 80 5001 SA 60
10:00:00 10.0.0.2 192.0.2.1 5002 80 A 100
10:00:00 192.0.2.1 10.0.0.2 80 5002 A 1500
10:00:01 10.0.0.1 192.0.2.1 5001 80 A 99
10:00:02 10.0.1.1 192.0.2.1 6001 80 S 40
10:00:02 10.0.1.2 192.0.2.1 6002 80 S 40
10:00:02 10.0.1.3 192.0.2.1 6003 80 S 40
10:00:02 10.0.1.4 192.0.2.1 6004 80 S 40
10:00:03 10.0.2.1 192.0.2.1 7000 21 S 40
10:00:03 10.0.2.1 192.0.2.1 7000 22 S 40
10:00:03 10.0.2.1 192.0.2.1 7000 23 S 40
10:00:04 192.0.2.1 10.0.0.1 80 5001 A 0
10:00:04 192.0.2.1 10.0.0.1 443 5002 A 99
10:00:04 192.0.2.1 10.0.0.1 443 5003 A 100
10:00:05 10.0.0.1 192.0.2.1 5001 80 A 199
10:00:05 10.0.0.1 192.0.2.1 5001 80 A 200
10:00:05 10.0.0.3 10.0.0.4 5003 53 A 512
10:00:06 10.0.0.2 192.0.2.1 5002 80 F 40
10:00:07 10.0.0.1 192.0.2.1 5001 80 F 40
10:00:07 10.0.0.2 192.0.2.1 5002 443 F 140
"""

LOG_LINES = _RAW_LOG.replace(" ", "\t").splitlines()

LN2 = 0.693147
LN3 = 1.098612
LN4 = 1.386294
TWO_TO_ONE = 0.636514

# Columns: label, packets, bytes, outbound/inbound packets, four outbound and four inbound entropies.
EXPECTED_PROFILE = [
    ("10:00:00", 4, 1720, 2, 2, LN2, LN2, 0.0, LN2, 0.0, LN2, LN2, LN2),
    ("10:00:01", 1, 99, 0, 1, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    ("10:00:02", 4, 160, 0, 4, 0.0, 0.0, 0.0, 0.0, 0.0, LN4, LN4, 0.0),
    ("10:00:03", 3, 120, 0, 3, 0.0, 0.0, 0.0, 0.0, LN3, 0.0, 0.0, 0.0),
    ("10:00:04", 3, 199, 3, 0, LN3, 0.0, TWO_TO_ONE, TWO_TO_ONE, 0.0, 0.0, 0.0, 0.0),
    (
        "10:00:05",
        3,
        911,
        0,
        3,
        0.0,
        0.0,
        0.0,
        0.0,
        TWO_TO_ONE,
        TWO_TO_ONE,
        TWO_TO_ONE,
        LN3,
    ),
    ("10:00:06", 1, 40, 0, 1, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    ("10:00:07", 2, 180, 0, 2, 0.0, 0.0, 0.0, 0.0, LN2, LN2, LN2, LN2),
]

EXPECTED_EIGENVALUES = [0.622153, 0.245926, 0.166382, 0.057388, 0]

EXPECTED_LOADINGS = [
    [0.008444, 0.251235, 0.679233, 0.679233, -0.118719],
    [-0.213713, 0.566477, -0.034009, -0.034009, 0.794429],
]

# Rank, label, both PCA coordinates and anomaly score for each of the seven closed buckets.
EXPECTED_RANKING = [
    (1, "10:00:02", 1.883234, -0.094294, 1.885594),
    (2, "10:00:05", 1.065127, 1.084709, 1.520226),
    (3, "10:00:00", 1.121613, 0.197371, 1.138846),
    (4, "10:00:03", -0.130426, 0.872770, 0.882461),
    (5, "10:00:04", 0.005374, -0.136031, 0.136137),
    (6, "10:00:06", 0.0, 0.0, 0.0),
    (7, "10:00:01", 0.0, 0.0, 0.0),
]


def make_example_packets() -> list[dict]:
    """Return the example log as packet rows in the first eight seconds from the test base time."""
    return [
        packet(
            int(time[-2:]),
            src,
            dst,
            src_port=src_port,
            dst_port=dst_port,
            tcp_flag=flag,
            bytes=int(size),
        )
        for time, src, dst, src_port, dst_port, flag, size in map(str.split, LOG_LINES)
    ]
