"""Builders for small test inputs. All tickers, companies and prices are synthetic."""

import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from barcube import schemas
from barcube.sources.dataset import TABLE_SCHEMAS

MARKET_OPEN = datetime(2024, 12, 30, 9, 30)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,4)": pa.decimal128(12, 4),
    "array<bigint>": pa.list_(pa.int64()),
    "array<struct<name:string,value:double>>": pa.list_(
        pa.struct({"name": pa.string(), "value": pa.float64()})
    ),
}


def make_arrow_table(rows, schema):
    """Build an Arrow table from dict or tuple rows and a DDL string in the `barcube.schemas` format."""
    fields = [
        (name, _ARROW_TYPES[dtype])
        for name, dtype in re.findall(r"(\w+) (\S+?)(?:, |$)", schema)
    ]
    names = [name for name, _ in fields]
    records = [row if isinstance(row, dict) else dict(zip(names, row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark, rows, schema=schemas.BARS):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_dataset(data_dir, **tables):
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def to_price(value):
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.0001"))


def bar(ticker, ts, close=10, volume=100, high=None, low=None, trade_count=None):
    """Build a bar record without `seq`. A numeric `ts` is an offset in minutes from `MARKET_OPEN`."""
    return {
        "ticker": ticker,
        "ts": (
            MARKET_OPEN + timedelta(minutes=ts) if isinstance(ts, (int, float)) else ts
        ),
        "open_price": to_price(close),
        "high_price": to_price(close if high is None else high),
        "low_price": to_price(close if low is None else low),
        "close_price": to_price(close),
        "volume": volume,
        "trade_count": trade_count,
    }


def assign_seq(bars):
    """Return the bars with ascending, non-contiguous `seq` values."""
    return [{**row, "seq": 1000 + 7 * i} for i, row in enumerate(bars)]


def generate_random_walk(
    ticker, count, seed=0, start=MARKET_OPEN, step=timedelta(minutes=1)
):
    rng = random.Random(f"{ticker}{seed}")
    close = 50.0
    bars = []
    for i in range(count):
        close = round(close * (1 + rng.choice([0, 1, 1]) * rng.gauss(0, 0.004)), 4)
        spread = round(rng.random() / 5, 2)
        volume = rng.randint(1, 900) * rng.choice([1] * 19 + [30])
        trade_count = rng.choice([None, 3, 8])
        bars.append(
            bar(
                ticker,
                start + i * step,
                close,
                volume,
                close + spread,
                close - spread,
                trade_count,
            )
        )
    return bars


def stock(key, ticker, company=None, sector="Tools", industry="Hammers", **overrides):
    return {
        "stock_key": key,
        "ticker": ticker,
        "company_name": company or f"{ticker} Works",
        "sector": sector,
        "industry": industry,
        "exchange": "NYSE",
        "currency": "USD",
        "market_cap_tier": "MID",
        "index_membership": "",
        "eff_from": date(2024, 1, 1),
        "is_current": True,
        **overrides,
    }


def make_line_rows(*files):
    """Build `schemas.LINES` rows from files, each given as a list of lines."""
    return [
        (100 * i, line_no, line)
        for i, lines in enumerate(files, 1)
        for line_no, line in enumerate(lines, 1)
    ]


def to_csv_lines(bars):
    columns = ("ts", "ticker", *schemas.BAR_VALUES)
    body = [
        ",".join("" if row[c] is None else str(row[c]) for c in columns) for row in bars
    ]
    return ["timestamp,ticker,open,high,low,close,volume,trade_count", *body]


def to_csv_text(bars):
    return "".join(f"{line}\n" for line in to_csv_lines(bars))
