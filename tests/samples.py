"""Test data builders. All names, prices and malformed inputs are synthetic."""

import datetime as dt
import json
import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotbook.conventions import BENCHMARK
from lotbook.schemas import BAR, LOT
from lotbook.sources.dataset import INPUT_TABLES
from lotbook.sources.frames import create_small_df

NAN = float("nan")
NOW = dt.datetime(2024, 6, 29, 1, tzinfo=dt.UTC)
LATER = NOW + dt.timedelta(hours=1)
EDITED_AT = dt.datetime(2024, 1, 1, tzinfo=dt.UTC)


def parse_date(text: str | None) -> dt.date | None:
    """Parse 'YYYY-MM-DD' or 'MM-DD', defaulting the year to 2024."""
    return text and dt.date.fromisoformat(text if len(text) == 10 else f"2024-{text}")


def bar(ticker, date, open=10.0, close=10.0, **overrides) -> dict:
    return (
        dict(zip(BAR.names, (ticker, parse_date(date), open, 99.0, 1.0, close, 100)))
        | overrides
    )


def loaded(ticker, date, open=10.0, close=10.0, load=1, **overrides) -> dict:
    lineage = {
        "metafile_name": f"load-{load}.parquet",
        "metafile_modified": dt.datetime(2024, 2, load),
    }
    return bar(ticker, date, open, close) | lineage | overrides


def lot(
    id,
    holder="h1",
    sym="AAA",
    shares=1.0,
    bought="01-02",
    buy_price=10.0,
    sale_price=None,
    sold=None,
) -> dict:
    values = (
        id,
        holder,
        "main",
        sym,
        shares,
        parse_date(bought),
        buy_price,
        sale_price,
        parse_date(sold),
        EDITED_AT,
    )
    return dict(zip(LOT.names, values))


def make_df(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType
) -> DataFrame:
    return create_small_df(
        spark,
        ([record.get(name) for name in schema.names] for record in records),
        schema,
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, with nulls last."""
    records = df.select(*(columns or "*")).toArrow().to_pylist()
    return sorted(
        (tuple(row.values()) for row in records),
        key=lambda row: [(value is None, value) for value in row],
    )


def write_parquet(
    path: Path, records: Iterable[Mapping], schema: StructType = BAR
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), to_arrow_schema(schema)), path)


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def write_dataset(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all input tables as Parquet, using an empty table for any not provided."""
    for name, schema in INPUT_TABLES.items():
        write_parquet(output_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(output_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small input tables with frequent nulls, NaNs, zeros, ties, duplicates and unusual names."""
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator:
    TICKERS = (
        BENCHMARK,
        "AAA",
        "AAB",
        "AB",
        "aaa",
        "FLAT",
        "X.ASX",
        "",
        " PAD",
        "GONE",
        "ZED",
        None,
    )
    SYMBOLS = (*TICKERS, "AAC", "AAAB", "A", "aab ", "BAA", "gone", "NOWHERE")
    HOLDERS = ("Ada", "ada ", "Émile", "", "Quorvane Nominees", "O'Neil", None)
    FILES = (
        "prices/a.parquet",
        "prices/b c+d%20.parquet",
        "prices/x=1/[e].parquet",
        "prices/f.parquet.tmp",
    )
    DAYS = [dt.date(2023, 10, 16) + dt.timedelta(days=offset) for offset in range(125)]

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[dict]]:
        stored_lots = [self.lot(id) for id in range(-3, 400, 2)]
        stored_lots += [{**self.pick(stored_lots), "id": id} for id in range(500, 520)]
        edited_lots = [
            self.pick([old] * 5 + [self.lot(old["id"]), self.lot(None)])
            for old in stored_lots[:-4]
        ]
        return {
            "raw_prices": self.raw_prices(),
            "raw_positions": stored_lots,
            "edited_positions": [
                {**record, "row_no": -3 * index}
                for index, record in enumerate(edited_lots)
            ],
            "delisted": [
                {"delisted_tickers": symbol}
                for symbol in ("GONE", "GONE", " PAD", 'Q,"Q', "")
            ],
            "load_ledger": self.ledger(),
            "landed_bars": [
                self.any_bar() | {"file_path": self.pick(self.FILES)}
                for _ in range(150)
            ],
            "landed_lines": self.landed_lines(),
            "wide_quotes": [self.wide_reply(reply_id) for reply_id in range(150)],
            "eod_payloads": [self.eod_reply(reply_id) for reply_id in range(40)],
            "listing_payloads": [
                {"payload_id": index, "body": self.listing()} for index in range(25)
            ],
            "company_info": [
                self.profile(ticker)
                for ticker in self.SYMBOLS[1:]
                if ticker is not None
            ],
            "fetch_configs": [self.settings(run_id) for run_id in range(60)],
        }

    def sometimes(self, default, *edge_cases):
        return self.pick(edge_cases) if self.random.random() < 0.08 else default

    def date(self):
        return self.sometimes(
            self.pick(self.DAYS),
            None,
            parse_date("2019-05-05"),
            parse_date("2025-01-31"),
            parse_date("06-29"),
        )

    def price(self, base_price: float = 20.0):
        return self.sometimes(
            base_price + self.random.randrange(-64, 65) / 64,
            None,
            NAN,
            0.0,
            -1.0,
            base_price * 100,
        )

    def bar(self, ticker, date) -> dict:
        prices = {
            name: 8.0 if ticker == "FLAT" else self.price()
            for name in ("open", "high", "low", "close")
        }
        volume = self.sometimes(self.pick([100, 2**40]), None, 0, -5)
        return {"ticker": ticker, "date": date, **prices, "volume": volume}

    def any_bar(self) -> dict:
        return self.bar(self.pick(self.SYMBOLS), self.date())

    def raw_prices(self) -> list[dict]:
        load_times = [
            dt.datetime(2023, 12, 31, 23, 59),
            dt.datetime(2024, 1, 1),
            dt.datetime(2024, 2, 1),
        ]
        versions = [
            self.bar(ticker, date)
            | {
                "metafile_name": self.pick(self.FILES),
                "metafile_modified": self.pick(load_times),
            }
            for ticker in self.TICKERS
            for date in [*self.DAYS, None]
            for _ in range(self.pick([0, 1, 1, 1, 1, 1, 2, 3]))
        ]
        return versions + self.random.sample(versions, 50)

    def lot(self, id) -> dict:
        shares = self.sometimes(self.random.randrange(1, 400) / 4, None, NAN, 0.0, -2.0)
        sale = {
            "close_price": self.pick([None, self.price()]),
            "close_date": self.pick([None, self.date()]),
        }
        overrides = {
            "account": self.pick(["main", "Main", None]),
            "last_edited": self.sometimes(EDITED_AT, None),
        }
        base_lot = lot(
            id,
            self.pick(self.HOLDERS),
            self.pick(self.SYMBOLS),
            shares,
            None,
            self.price(24),
        )
        return base_lot | {"buy_date": self.date()} | sale | overrides

    def ledger(self) -> list[dict]:
        entries = [
            *[("raw", "stock_open_close_prices", self.FILES[0])] * 2,
            ("raw", "stock_open_close_prices", "prices/expired.parquet"),
            ("trial", "stock_open_close_prices", self.FILES[1]),
            ("raw", "csv_prices", "csv_prices/0 x.csv"),
            ("raw", "archive", "json_prices/1 x.json"),
        ]
        return [
            dict(
                zip(
                    INPUT_TABLES["load_ledger"].names, (*entry, dt.datetime(2024, 2, 1))
                )
            )
            for entry in entries
        ]

    def json_record(self) -> dict:
        record = {
            **self.any_bar(),
            "adjusted_close": self.price(10),
            "date": str(self.date()),
            "note": {"a": [1]},
        }
        edge_cases = (None, "12", "NaN", "", "2024-02-30", True, [1], 2.5)
        return {
            key: self.sometimes(value, *edge_cases)
            for key, value in record.items()
            if value == value
        }

    def csv_line(self, record: dict, header: list[str]) -> str:
        edge_cases = (
            "",
            "n/a",
            " 5 ",
            "1e2",
            ".5",
            '"1,200.50"',
            '"say ""hi"""',
            "2024-02-30",
            "2024-1-5",
            "1d",
        )
        line = ",".join(
            self.sometimes(
                str(record.get(name) or "").removesuffix("+00:00"), *edge_cases
            )
            for name in header
        )
        return self.sometimes(
            line,
            "",
            " ",
            ",".join(header),
            f"{line},extra",
            line.partition(",")[0].strip('"'),
        )

    def landed_lines(self) -> list[dict]:
        headers = [
            BAR.names,
            BAR.names[::-1],
            [*BAR.names, "remark"],
            BAR.names[:-2],
            BAR.names,
        ]
        files = {
            "csv_prices/header only.csv": [",".join(BAR.names)],
            "csv_prices/upload.csv.tmp": ["x", "y"],
        }
        for index, header in enumerate(headers):
            records = (json.dumps(self.json_record()) for _ in range(40))
            columns = self.random.sample(LOT.names, 10 - index % 2)
            bar_lines = (self.csv_line(self.any_bar(), header) for _ in range(60))
            json_lines = (
                self.sometimes(text, "", text[:-1], text * 2, "[]", "7")
                for text in records
            )
            lot_lines = (self.csv_line(self.lot(5), columns) for _ in range(60))
            files[f"csv_prices/{index} x.csv"] = [",".join(header), *bar_lines]
            files[f"json_prices/{index} x.json"] = list(json_lines)
            files[f"positions/{index}.csv"] = [",".join(columns), *lot_lines]
        return [
            {"file_path": path, "line_no": line_no, "line": line}
            for path, lines in files.items()
            for line_no, line in enumerate(lines, 1)
        ]

    def wide_reply(self, reply_id: int) -> dict:
        quotes = [
            self.sometimes(
                self.any_bar() | {"volume": self.pick([7.0, 7.6, NAN])}, None
            )
            for _ in range(6)
        ]
        timestamp = dt.datetime.combine(
            self.date() or self.DAYS[-1], self.pick([dt.time(), dt.time(23, 30)])
        )
        return {
            "reply_id": reply_id // 2,
            "date": timestamp,
            "quotes": self.sometimes(quotes, None, []),
        }

    def eod_reply(self, reply_id: int) -> dict:
        body = json.dumps(
            [
                self.sometimes(self.json_record(), None, 3, "{}", [])
                for _ in range(self.pick([1, 1, 9]))
            ]
        )
        bad_bodies = (
            None,
            "",
            "[]",
            body[:-1],
            f"{body} trailing",
            f"{body}]",
            "<html>",
            '{"error": "quota"}',
            "null",
        )
        ticker = self.pick([BENCHMARK, "X.ASX", "AAA"])
        return {
            "reply_id": reply_id,
            "ticker": ticker,
            "body": self.pick([body] * 12 + [*bad_bodies]),
        }

    def listing(self) -> str | None:
        fields = self.random.sample(
            ["cik", "name", "ticker", "exchange", "tier"], self.pick([4, 5, 5])
        )
        choices = {
            "cik": [17, 2**40, None, 1.5, "x"],
            "ticker": self.SYMBOLS,
            "name": ['Café "Nord"', ""],
        }
        entries = [
            [self.pick(choices.get(field, ["North", None])) for field in fields]
            for _ in range(6)
        ]
        body = json.dumps(
            {
                "fields": fields,
                "data": [self.sometimes(entry, entry[:2], None) for entry in entries],
            }
        )
        return self.pick(
            [body] * 9
            + [None, body[:-2], f"{body}}}", "{}", json.dumps({"data": entries})]
        )

    def profile(self, ticker: str) -> dict:
        caps = [None, NAN, -1.0, 250e6, 250e6 - 1, 2e9, 10e9, 200e9]
        labels = {
            name: self.pick(["Power", "Food", "", None])
            for name in ("sector", "industry")
        }
        cap_fields = {
            "fast_market_cap": self.pick([None, *caps]),
            "info_market_cap": self.pick(caps),
        }
        return {"ticker": ticker} | cap_fields | labels

    def settings(self, run_id: int) -> dict:
        return {
            "run_id": run_id,
            "tickers": self.pick(
                [None, [], [None], *[self.random.choices(self.SYMBOLS, k=4)] * 6]
            ),
            "start_date": self.pick([None, self.date()]),
            "end_date": self.pick([None, self.date()]),
            "period": self.pick(
                [
                    "0d",
                    "200d",
                    "4mo",
                    "16mo",
                    "1y",
                    "max",
                    "5D",
                    "1000d",
                    "5d\n",
                    "",
                    None,
                ]
            ),
            "bar_interval": "1d",
            "auto_adjust": True,
            "full_refresh": self.pick([True, False]),
        }
