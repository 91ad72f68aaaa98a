"""Edge-case test data with ties, skewed keys, unmatched ids, nulls and invalid settings.

All data is synthetic, including the deliberately malformed lines. Timestamps straddle a block
boundary of the running totals, both in milliseconds and in seconds.
"""

import json
import math
import random
import struct
from datetime import UTC, datetime, timedelta

BOUNDARY_MS = 104_332 * 2**14 * 1000
FIRST_ID = 5_000_000_000

GEOS = ["QX"] * 6 + [
    "qx",
    "QX ",
    " NA",
    "NA",
    "null",
    "",
    "Q,X",
    'Q"X',
    "Q\\X",
    "ÖX",
    "🌐Z",
    "ＱX",
]
PRICES = [10.0] * 4 + [52.5, 0.0, -0.0, -3.25, 999.0, 0.1, 17.0]
HOSTS = ["a.invalid", "A.invalid", "", "007", "b/ö c.invalid"]
SIDES = ["view", "purchase", "receipt"]
ENGINES = ["microbatch", "continuous", "topology", ""]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    generators = (
        endpoints,
        geo_codes,
        job_configs,
        ad_events,
        wire_lines,
        binary_captures,
        join_legs,
        bench_runs,
        result_lines,
        latency_lines,
        stat_lines,
        host_lines,
        events,
    )
    tables = {generator.__name__: list(generator(rng)) for generator in generators}
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def random_timestamp(rng: random.Random) -> int:
    """Return a timestamp near ``BOUNDARY_MS``, often on a window boundary, with rare outliers."""
    step_ms = rng.choice([1, 250, 1000, 2000])
    offset_ms = rng.choice([0] * 60 + [-200_000, 3_600_000])
    return BOUNDARY_MS + offset_ms + rng.randrange(-30_000, 30_000) // step_ms * step_ms


def creation(rng: random.Random, arrival_ms: int) -> int:
    return arrival_ms - rng.choice(
        [0, 0, 1, 750, 1000, 2000, -500, 10_000, 12_000, 20_000_000]
    )


def endpoints(rng):
    fractions = [None, 1.0, -1.0, 0.29, -0.29, 0.6, -0.6]
    fractions += [0.0, math.nan, 1.5, 0.001, -1e-18, -math.inf]
    for i in range(26):
        yield (
            FIRST_ID + i,
            rng.choice(HOSTS),
            7100 + i,
            i % 5 - 1,
            rng.choice(["integer", "float", "Float"]),
            fractions[i % len(fractions)],
            rng.choice([0, -4, 1, 64, 130, 130, 200, 333]) if i > 1 else 200,
            rng.choice([0, 1, 1, 2, 3, 5, 7]) if i > 1 else 3,
            rng.choice([-1, 0, 10, 500, 500, 2100]),
            rng.choice([None, 0, -2, 1, 4, 5, 13, 40]) if i > 1 else i * 11,
            rng.choice([None, 0, 1, 2, 3, 4]) if i > 1 else 2,
            rng.choice([None, 0, -1, 1, 5, 10]),
            rng.choice([None, -1, 0, 0, 1, 3, 8]) if i > 1 else 12 * i + 2,
            random_timestamp(rng),
        )


def geo_codes(rng):
    return ((f"G{i:03d}"[::-1], 3 * i - 20) for i in range(120))


def job_configs(rng):
    configs = [
        ("KeyedWindowedAggregation", 7000, 3000, -1, True, 0),
        ("KeyedWindowedAggregation", 1, 9, 1500, False, None),
        ("KeyedWindowedAggregation", 8000, 2000, 0, False, None),
        ("KeyedWindowedAggregation", 8000, 2000, 2000, None, None),
        ("GlobalWindowedAggregation", 5000, 2000, None, False, None),
        ("GlobalWindowedAggregation", 2000, 8000, None, True, None),
        ("WindowedJoin", 3000, 2000, None, None, 7),
        ("WindowedJoin", 4000, 4000, None, None, None),
        ("DummyConsumer", -1, None, None, None, 0),
        ("dummyconsumer", None, None, None, None, None),
        (None, 8000, 2000, 2000, True, 1000),
    ]
    return ((i, *row) for i, row in enumerate(configs))


def random_endpoint_id(rng: random.Random) -> int:
    """Return an endpoint id skewed towards two hot keys. A few ids are not in ``endpoints``."""
    return FIRST_ID + rng.choice([0, 1, rng.randrange(2, 29)])


def ad_events(rng):
    for i in range(1500):
        arrival_ms = random_timestamp(rng)
        row = (
            FIRST_ID + i,
            random_endpoint_id(rng),
            rng.randrange(-3, 210),
            rng.choice([*GEOS, None]),
            rng.choice([*PRICES, *PRICES, None, math.nan, math.inf]),
            rng.choice([creation(rng, arrival_ms)] * 30 + [None, None, -1500]),
            arrival_ms,
        )
        yield from [row] * rng.choice([1] * 20 + [3])


def wire_lines(rng):
    malformed = [
        None,
        "",
        "link lost",
        "{}",
        '{"key":"QX","value":"7","ts":"17',
        '{"key":5,"value":"7","ts":"17"}',
        '{"KEY":"QX","value":"7","ts":"17"}',
        '{"key":"QX","value":"07","ts":"17"}',
        '{"key":"QX","value":"1e999","ts":"17"}',
        '{"key":"QX","value":"7","ts":"-17"}',
        '{"key":"QX","value":"7","ts":17.0}',
    ]
    for i in range(900):
        arrival_ms = random_timestamp(rng)
        price = rng.choice(PRICES)
        ts = creation(rng, arrival_ms)
        fields = {
            "via": {"key": "}"},
            "key": rng.choice(GEOS),
            "value": rng.choice([price, str(price), f"{price:e}"]),
            "ts": rng.choice([ts, str(ts)]),
        }
        payload = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
        line = rng.choice(["", ' \0\0"}']) + payload + rng.choice(["", " \0{"])
        row = (
            i,
            random_endpoint_id(rng),
            arrival_ms,
            rng.choice([line] * 9 + [rng.choice(malformed)]),
        )
        yield from [row] * rng.choice([1] * 20 + [2])


def binary_captures(rng):
    for i in range(60):
        arrival_ms = random_timestamp(rng)
        records = (
            struct.pack(
                ">iiQ",
                rng.choice([0, 1, 7, -1, -(2**31), 2**31 - 1]),
                rng.choice([0, 393, -1, -(2**31), 2**31 - 1]),
                rng.choice(
                    [creation(rng, arrival_ms)] * 20 + [0, 2**63 - 1, 2**63, 2**64 - 1]
                ),
            )
            for _ in range(rng.randrange(6))
        )
        payload = b"".join(records) + b"\xff" * rng.choice([0, 0, 15])
        row = (
            i,
            random_endpoint_id(rng),
            arrival_ms,
            rng.choice([payload] * 9 + [None]),
        )
        yield from [row] * rng.choice([1] * 9 + [2])


def join_legs(rng):
    for id_offset in rng.sample(range(5000), 700):
        yield (
            FIRST_ID + id_offset,
            rng.choice([7, 7, None, *rng.sample(range(2**60, 2**60 + 60), 4)]),
            rng.choice([*SIDES * 5, "View"]),
            BOUNDARY_MS + rng.randrange(12) * 10_000 + rng.choice([0, 0, 1]),
            rng.choice([*GEOS, None]),
            rng.choice([*PRICES, None, math.nan]),
            rng.choice(["web", "", None]),
        )


def bench_runs(rng):
    host_lists = [
        HOSTS[:2],
        [HOSTS[0], HOSTS[0], None],
        [],
        None,
        [HOSTS[2], "unknown.invalid"],
    ]
    for i in range(24):
        start_ms = BOUNDARY_MS + rng.choice([-20_000, -20_000, -10_500, 0])
        yield (
            FIRST_ID + i,
            rng.choice(ENGINES[:1] * 3 + ENGINES),
            rng.choice(["WindowedJoin"] * 5 + ["windowedjoin"]),
            rng.choice([8000, 8000, 8000, 4000, None, None]),
            None,
            rng.choice([2] * 6 + [0, 4]),
            rng.choice(host_lists),
            rng.choice([40_000] * 6 + [0, 90_000]),
            start_ms,
            rng.choice(
                [start_ms + 25_000] * 4
                + [start_ms + 70_001, start_ms - 1, 10**15, None]
            ),
            rng.choice([True, False, None]),
        )


def random_run_id(rng: random.Random) -> int:
    """Return a skewed run id.

    One run gets a third of all rows, some runs get none, and some ids are not in ``bench_runs``.
    """
    return FIRST_ID + rng.choice([0, rng.randrange(3, 27), rng.randrange(3, 27)])


def result_lines(rng):
    files = ["a/part-0", "a/part-1", 'b/"x", y', "a/_temporary/part-0", "a/_Temporary"]
    geos = ["QX", "QX", "", " NA ", "null", 'Q"X', '"', "Q\\", "#ÖX", "Q\nX", "Q\r\nX"]
    means = ["52.5", "1.5E2", "-0.25", "7", "NaN", "-Infinity", "1e999", "07.5", "nan"]
    line = ""
    for i in range(1800):
        emitted_ms = random_timestamp(rng)
        latency = rng.choice([rng.randrange(-150, 900), rng.randrange(40_000), 500])
        max_ts = emitted_ms - latency
        arrival_ms = rng.choice([0, max_ts - 5, max_ts + 40, max_ts + 17_000])
        geo = rng.choice(geos)
        mean = rng.choice(means)
        count = rng.choice([0, -1, 3, 40, 40])
        new_line = rng.choice(
            [
                f"({geo},{latency},{mean},{count},{max_ts},{arrival_ms})",
                f"{geo},{latency:05d},{max_ts},{mean},{count},{arrival_ms}",
                f"({latency},{max_ts},{arrival_ms})",
            ]
        )
        line = rng.choice(
            [new_line] * 20
            + [line] * 4
            + [new_line[:9], new_line + "\n", f"({new_line})", ""]
        )
        yield random_run_id(rng), rng.choice(files), i + 1, line
    yield FIRST_ID + 30, "only", 1, f"(5,{BOUNDARY_MS},1)"
    yield from (
        (FIRST_ID + 31, "level", n, f"(5,{BOUNDARY_MS + 700 * n},1)")
        for n in range(1, 9)
    )
    yield from (
        (FIRST_ID + 32, "at once", n, f"({n},{BOUNDARY_MS - n},1)") for n in range(1, 9)
    )


def latency_lines(rng):
    for _ in range(2500):
        latency = int(rng.paretovariate(0.9) * 40) - 60
        edge_cases = [f"{latency:06d}", None, "", " 5", "5\n", "٥", "2.5"]
        line = rng.choice([str(latency)] * 30 + edge_cases)
        yield FIRST_ID + rng.choice([0, 0, 1, 2]), random_timestamp(rng), line
    yield FIRST_ID + 3, BOUNDARY_MS, "timeout"
    yield FIRST_ID + 4, BOUNDARY_MS, "9" * 15
    # The last value lies exactly three standard deviations from the mean.
    yield from ((FIRST_ID + 5, BOUNDARY_MS, line) for line in ["1"] * 9 + ["11"])


def stat_lines(rng):
    run_hosts = {(random_run_id(rng), rng.choice(HOSTS[:4])) for _ in range(60)}
    for run_id, host in sorted(run_hosts):
        for metric in rng.sample(["created", "sent", "queued", "Queued"], 3):
            max_count = rng.choice([50, 10_000, 10_000, 30_000])
            for write_index in range(rng.randrange(1, 4)):
                for line_no in range(rng.choice([1, 6, 50])):
                    second = BOUNDARY_MS // 1000 + rng.randrange(-25, 25)
                    line = f"{second},{rng.choice([max_count, rng.randrange(-2, max_count)])}"
                    malformed = rng.choice(
                        ["second,count", "", f"{second},", f"{line},1"]
                    )
                    yield run_id, host, metric, write_index, line_no, (
                        line if line_no else malformed
                    )


def host_lines(rng):
    cpu_profiles = [(2, 1, 0), (45, 7, 1), (88, 10, 0), (20, 5, 55)]
    invalid_timestamps = [
        "02-30-2024 10:00:00",
        "03-02-2024 24:00:00",
        "03-02-2024 10:00:60",
        "3-2-2024 1:0:0",
    ]
    for line_no in range(500):
        us, sy, wa = (
            baseline + rng.randrange(5) for baseline in rng.choice(cpu_profiles)
        )
        counters = [
            1,
            0,
            0,
            rng.randrange(10**7),
            5,
            6,
            0,
            0,
            0,
            rng.randrange(99),
            7,
            8,
        ]
        timestamp = datetime.fromtimestamp(random_timestamp(rng) // 1000, UTC).strftime(
            "%m-%d-%Y  %H:%M:%S"
        )
        fields = [
            *counters,
            us,
            sy,
            0,
            wa,
            -1,
            rng.choice([timestamp] * 20 + invalid_timestamps),
        ]
        line = rng.choice(["", "  "]) + rng.choice([" ", "   "]).join(map(str, fields))
        variants = [
            line + " ",
            line + " 1",
            line[:30],
            line.replace(" ", "\t"),
            " r  b  swpd",
        ]
        yield rng.choice(HOSTS[:3]), line_no, rng.choice([line] * 20 + variants)


def events(rng):
    for i in range(500):
        day = datetime(*rng.choice([(2024, 3, 10)] * 9 + [(1970, 1, 1)]), tzinfo=UTC)
        hours = 2 * rng.randrange(-6, 6)
        microseconds = rng.choice([0, -1, 999])
        event_time = day + timedelta(hours=hours, microseconds=microseconds)
        yield (
            FIRST_ID + i // 2,
            rng.choice([event_time] * 20 + [None]),
            rng.choice([1, 1, None, *rng.sample(range(30), 3)]),
            rng.choice(["view", "view", "purchase", "purchase", "View", None]),
            rng.choice([*PRICES, None, math.nan, -math.inf]),
        )
