"""Small input tables for the tests. All rows are synthetic, and many are deliberately invalid."""

import datetime as dt
import math
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tenorlake.conventions import TENOR_DAYS, USD_PER_UNIT_CURRENCIES
from tenorlake.tables import (
    EXCHANGE_RATE,
    FORWARD_POSITIONS,
    FX_CARRY,
    QUOTE_FEED,
    QUOTE_FILES,
    QUOTE_REVIEWS,
    QUOTE_SOURCES,
    RATE_CORRECTIONS,
    TableSpec,
)

NAN, INF = math.nan, math.inf
INVALID_VALUES = (None, NAN, INF, -INF, 0.0, -999.0)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

_TENOR_LABELS = {days: label for label, days in TENOR_DAYS.items()}


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parse_timestamp(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def weekday_range(start: str, end: str) -> list[dt.date]:
    dates = map(
        dt.date.fromordinal, range(day(start).toordinal(), day(end).toordinal() + 1)
    )
    return [date for date in dates if date.weekday() < 5]


def make_arrow_table(
    spec_or_ddl: TableSpec | str, rows: Iterable[Sequence]
) -> pa.Table:
    ddl = spec_or_ddl.columns if isinstance(spec_or_ddl, TableSpec) else spec_or_ddl
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(
    spark: SparkSession, spec_or_ddl: TableSpec | str, rows: Iterable[Sequence]
) -> DataFrame:
    ddl = spec_or_ddl.columns if isinstance(spec_or_ddl, TableSpec) else spec_or_ddl
    return spark.createDataFrame(make_arrow_table(spec_or_ddl, rows), ddl)


def make_returns_df(
    spark: SparkSession, returns_by_currency: dict[str, Iterable[float]]
) -> DataFrame:
    """Build a daily returns DataFrame from one series per currency, all with the same start date."""
    rows = [
        (day("2020-01-01") + dt.timedelta(n), currency, value, value, 0.25)
        for currency, values in returns_by_currency.items()
        for n, value in enumerate(values)
    ]
    schema = "asof_dt date, currency string, spot_return double, total_return double, carry double"
    return make_df(spark, schema, rows)


def rate(
    date: dt.date | None, currency: str, tenor_days: int, units_per_usd: float | None
) -> tuple:
    """Build an internally consistent rate table row from a value in units per USD."""
    is_inverted = currency in USD_PER_UNIT_CURRENCIES and units_per_usd
    label = _TENOR_LABELS.get(tenor_days, "odd")
    return (
        date,
        currency,
        tenor_days,
        label,
        1 / units_per_usd if is_inverted else units_per_usd,
        units_per_usd,
    )


def message(
    quote_id: int,
    quoted_at: str | dt.datetime | None,
    value: float | None = 1.1,
    currency: str | None = "EUR",
    tenor: str | None = "spot",
    source_id: int = 1,
    delay_seconds: float = 1,
) -> tuple:
    quoted_ts = parse_timestamp(quoted_at) if isinstance(quoted_at, str) else quoted_at
    published_ts = (quoted_ts or parse_timestamp("2024-01-02")) + dt.timedelta(
        seconds=delay_seconds
    )
    return quote_id, source_id, currency, tenor, value, quoted_ts, published_ts, None


def _generate_rate_rows(rng: random.Random) -> list[tuple]:
    # The calendar has a six-week gap and one Saturday with quotes for only two currencies.
    dates = weekday_range("2023-03-01", "2023-07-14") + weekday_range(
        "2023-08-28", "2024-01-16"
    )
    spot_rates = {"EUR": 0.9, "GBP": 0.8, "JPY": 140, "MXN": 18, "CHF": 0.9}
    spot_rates |= {"eur": 3, "Ñ€": 7, "LATE": 5}
    saturday = day("2023-10-07")
    rows = [
        rate(saturday, currency, days, spot_rates[currency])
        for currency in ("EUR", "JPY")
        for days in (0, 90)
    ]
    for date in dates:
        market_return = rng.gauss(0, 0.004)
        for currency in spot_rates:
            spot_rates[currency] *= (
                1
                + market_return
                + rng.gauss(0, 0.0005 if currency in ("EUR", "CHF") else 0.005)
            )
            if rng.random() < 0.03 or (currency == "LATE" and date < day("2023-12-11")):
                continue
            for tenor_days in (
                (-1, 0, 30, 45, 90, 180, 360) if currency in ("EUR", "JPY") else (0, 90)
            ):
                units_per_usd = spot_rates[currency] * math.exp(
                    rng.gauss(0.02, 0.002) * tenor_days / 360
                )
                if currency == "MXN" and rng.random() < 0.02:
                    units_per_usd *= 100
                if rng.random() < 0.98:
                    units_per_usd = (
                        rng.choice(INVALID_VALUES)
                        if rng.random() < 0.02
                        else units_per_usd
                    )
                    rows.append(rate(date, currency, tenor_days, units_per_usd))
        rows += [
            rate(date, "PEG", 0, 3.75),
            rate(date, "PEG", 90, 3.75),
            rate(date, "FWD", 90, 2),
        ]
    return rows + [
        rate(None, "EUR", 0, 0.9),
        rate(None, "EUR", 90, 0.9),
        rate(None, "NODATE", 0, None),
        rate(day("1969-12-31"), "ONCE", 0, 1.0),
        (day("2023-05-02"), "AUD", 0, "SPOT", 0.65, 0.65),
        (day("2023-05-03"), "AUD", 0, "spot", 0.65, None),
        (day("2023-05-04"), "AUD", 0, "3M", None, 1.5),
    ]


def _generate_carry_rows(rng: random.Random, rates: list[tuple]) -> list[tuple]:
    def sample_carry(date: dt.date, currency: str) -> float | None:
        if currency == "PEG" or date == day("2023-06-30"):
            return 0.01
        if rng.random() < 0.03:
            return rng.choice(
                (None, NAN, INF, -INF, 5000.0 if currency == "MXN" else 0.0)
            )
        return round(rng.gauss(0.001, 0.001), 3)

    keys = [row[:3] for row in rates if row[0] and row[2] > 0 and rng.random() < 0.98]
    rows = [
        (*key, sample_carry(*key[:2])) for key in keys if key[0] != day("2024-01-10")
    ]
    return rows + [
        (day("2023-02-25"), "GONE", 90, 0.1),
        (day("2023-02-26"), "GONE", 90, None),
    ]


def _generate_correction_rows(rng: random.Random, rates: list[tuple]) -> list[tuple]:
    sampled_rates = [rng.choice(rates) for _ in range(40)]
    duplicated_rates = [row for row in sampled_rates for _ in range(2)]
    rows = [
        rate(*row[:3], rng.choice((1.5, row[5], *INVALID_VALUES)))
        for row in duplicated_rates
    ]
    rows += [
        rate(day("2023-11-15"), "JPY", 0, x)
        for x in (150.0, 150.0, None, NAN, 151.0, 150.0)
    ]
    # New calendar dates: inside the gap, before the first date, and after the last one.
    for date in ("2023-08-01", "2023-01-05", "2024-02-20"):
        rows += [rate(day(date), "EUR", 0, 0.91), rate(day(date), "EUR", 90, 0.92)]
    rows += [
        rate(day("2023-09-09"), "GBP", 0, 0.8),
        rate(day("2023-07-14"), "GBP", 0, 0.7),
    ]
    rows += [rate(None, "EUR", 0, 0.5), rate(None, "EUR", 0, 0.6), (None,) * 6]
    rows += [rate(day("2023-11-15"), None, d, 1.0) for d in (0, 90)]
    rows += [rate(day("2023-11-15"), "EUR", None, 1.0)]
    issue_times = [parse_timestamp(f"2024-01-{rng.randint(13, 15)}") for _ in rows]
    return [
        (7 * (index - 3), issue_times[index], *row, None)
        for index, row in enumerate(rows)
    ]


def _generate_feed_rows(rng: random.Random) -> list[tuple]:
    spot_rates = {"EUR": 1.1, " eur ": 1.1, "JPY": 145.0, "Gbp": 1.27, "MXN": 17.0}
    rows = []
    for quote_id in rng.sample(range(1_000, 9_000), 1_500):
        currency, tenor = rng.choice(list(spot_rates)), rng.choice(
            ["spot"] * 5 + list(TENOR_DAYS)
        )
        value = spot_rates[currency] * rng.gauss(1 if tenor == "spot" else 0, 0.002)
        if tenor == "spot" and quote_id % 12 == 0:
            value *= rng.choice((1.05, 0.9, 10))
        quoted_at = parse_timestamp("2024-01-08") + dt.timedelta(
            minutes=15 * rng.randrange(4 * 96)
        )
        delay = rng.choice((-5, 0, 0.25, 60, 60.000001, 900, 86_400, rng.random()))
        rows.append(
            message(
                quote_id, quoted_at, value, currency, tenor, rng.randint(1, 5), delay
            )
        )
    edge_cases = [
        # The 02:xx times fall in the DST gap in New York, the test session's time zone.
        ("2023-03-12 01:45", 0.66, "AUD", "spot"),
        ("2023-03-12 02:30", 0.67, "AUD", "spot"),
        ("2023-03-12 02:45", 0.001, "AUD", "3M"),
        ("2023-03-12 03:30:00", 0.002, "AUD", "3M"),
        ("2023-03-12 03:30:00.000001", 0.003, "AUD", "1M"),
        ("2023-12-31 23:30", 0.6, "NZD", "spot"),
        ("2023-12-31 23:45", -0.6, "NZD", "3M"),
        ("2024-01-01 00:10", -0.7, "NZD", "6M"),
        ("2024-01-17 16:00:00", 1.35, "CAD", "spot"),
        ("2024-01-17 16:00:00.000001", 1.45, "CAD", "spot"),
        (None, 1.1, "EUR", "spot"),
        *[
            ("2024-01-09", 1.1, code)
            for code in (None, "", " ", "EUR\n", "\tEUR", "É", "E R")
        ],
        *[
            ("2024-01-09", 1.1, "EUR", tenor)
            for tenor in (None, "", "3m", "SPOT", "spot ")
        ],
        *[
            ("2024-01-09", value, "EUR", tenor)
            for value in INVALID_VALUES
            for tenor in ("spot", "1Y")
        ],
    ]
    rows += [message(quote_id, *case) for quote_id, case in enumerate(edge_cases)]
    rows.append(message(999, None, source_id=77))
    return rows + rng.choices(rows, k=150) + [rows[0]] * 50


def _files() -> list[tuple]:
    bodies = [
        (
            "spot",
            "Date,EUR,JPY,MXN\n2023-12-28,1.25,100,20\n2023-12-29,1.28,102,\n1/2/2024,0,101,21",
        ),
        (
            "points",
            "\ufeff Date ,JPY , EUR\r\n01/02/2024,-1.2,.004\r\n\r\n2023-12-29,-1.1,5e-3\r\n",
        ),
        (
            "points",
            "Date,EUR,,EUR,JPY,CHF\n2023-12-28,1,2,+0.005,-1.\n2024-01-03,1,2,3,4,5,6\n \n",
        ),
        (
            "spot",
            "Date,EUR,JPY\n2024-01-03,1.26,99\n2024-01-03,1.27,100\n2024-01-04,1.3,100\r",
        ),
        (
            "points",
            "Date,EUR,JPY\n2024-01-03,0.004,-1\n2024-01-04,-1.3,-1\nEnd of report",
        ),
        (
            "spot",
            "Date,a,b,c,d,e,f,g,h,i,j\n2023-12-27,NaN,1e999,0x10,1d,١٢,.,1_0,\t1,1 2,-999",
        ),
        (
            "spot",
            "Date,GBP\n2023-02-29,1\n2023-1-5,1\n13/1/2023,1\n1/2/23,1\n0000-01-01,1\n,1",
        ),
        (
            "spot",
            "Date,GBP\n2023-12-01 00:00,1\n12023-12-01,1\n1/1/0000,1\n 2/29/2020 , 1.3 ",
        ),
        ("spot", "Date,MXN,PEG,eur\n2023-12-28,N/A,3.75,2"),
        ("fixings", "Date,EUR\n2023-12-28,9"),
        *[("spot", body) for body in (None, None, "", "")],
        *[("spot", body) for body in ("Date", "Date\n2023-12-28", "\nDate,EUR")],
        *[
            ("points", body)
            for body in ("", "date,EUR\n2023-12-28,1", "\ufeff\ufeffDate,EUR")
        ],
    ]
    bodies += bodies[3:5] * 2
    received_times = [
        parse_timestamp("2024-01-05") - dt.timedelta(hours=i % 2)
        for i in range(len(bodies))
    ]
    return [
        (i, "made_up.csv", kind, received_times[i], body)
        for i, (kind, body) in enumerate(bodies)
    ]


def _generate_position_rows(rng: random.Random) -> list[tuple]:
    start_dates = [
        None,
        day("2023-12-20"),
        day("2024-01-12"),
        day("2024-01-13"),
        day("1999-01-01"),
    ]
    start_dates += rng.sample(weekday_range("2023-01-02", "2024-01-12"), 20)
    rolled_from_ids = [
        None,
        *range(139),
        141,
        142,
        140,
        142,
        144,
        9_999,
        145,
        145,
        None,
        None,
    ]
    rows = [
        (
            position_id,
            rng.randint(1, 4),
            rng.choice(("EUR", "GBP", "JPY", "MXN", "eur", "PEG", "NONE")),
            rng.choice(start_dates),
            rng.choice((None, -2, -1, 0, 1, 4, 8, 30_000, 2**31 - 1, -(2**31))),
            rng.choice((None, 0, 1_000_000, -1_000_000, 2_500_000)),
            rng.choice((1.0, 1.1, 140.0, *INVALID_VALUES)),
            rolled_from,
        )
        for position_id, rolled_from in enumerate(rolled_from_ids)
    ]
    return rows + [
        (200, 5, "NONE", day("2024-01-02"), 0, 1_000, 1.0, None),
        (201, 6, "LATE", day("2023-11-01"), 1, 1_000, 5.0, None),
        (202, 6, "LATE", day("2023-11-01"), 1, -1_000, 5.0, None),
    ]


def generate_edge_case_tables() -> dict[TableSpec, list[tuple]]:
    """Generate all input tables, covering each edge case the jobs must handle."""
    rng = random.Random(7)
    rates = _generate_rate_rows(rng)
    feed = _generate_feed_rows(rng)
    reviewed_quote_ids = [row[0] for row in rng.choices(feed, k=900)]
    return {
        EXCHANGE_RATE: rates,
        FX_CARRY: _generate_carry_rows(rng, rates),
        RATE_CORRECTIONS: _generate_correction_rows(rng, rates),
        QUOTE_FEED: feed,
        QUOTE_FILES: _files(),
        QUOTE_SOURCES: [
            (source_id, f"Source {source_id}", session_gap)
            for source_id, session_gap in {
                1: 45,
                2: None,
                3: 0,
                4: 2**31 - 1,
                9: 5,
            }.items()
        ],
        QUOTE_REVIEWS: [
            (
                index,
                quote_id,
                parse_timestamp("2024-01-20"),
                None if index % 9 == 0 else quote_id % 12 == 0,
            )
            for index, quote_id in enumerate(reviewed_quote_ids)
        ],
        FORWARD_POSITIONS: _generate_position_rows(rng),
    }


def write_tables(data_dir: Path, tables: dict[TableSpec, list[tuple]]) -> str:
    """Write each table as a Parquet file in an input directory, with its rows in random order."""
    for spec, rows in tables.items():
        shuffled = random.Random(1).sample(rows, len(rows))
        pq.write_table(
            make_arrow_table(spec, shuffled), data_dir / f"{spec.name}.parquet"
        )
    return str(data_dir)


def write_text(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)
