"""Generate a small synthetic snapshot with a deliberately higher rate of bad data than real feeds have."""

import random
from datetime import UTC, datetime
from itertools import count, product
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import NAN, make_table
from wickline.plans.snapshot import SNAPSHOT_MS
from wickline.schemas import CANDLE_KEY, INPUT_TABLE_SCHEMAS, OHLCV_COLUMNS
from wickline.settings import (
    DAY_MS,
    GRID_ORIGIN_MS,
    HOUR_MS,
    MINUTE_MS,
    TIMEFRAME_MINUTES,
)

SYMBOLS = ["ZENTHA", "zentha", "AÑO", "1000Ω", "A.B-C", "007"]
PAIRS = [f"{symbol}/DOLX" for symbol in SYMBOLS] + [
    "ZENTHA/AÑO",
    "FAR/AÑO",
    "FAR/OFF",
    "LONE/ISLE",
    "BARE",
    "A/B/C",
]
MINUTES_BY_TIMEFRAME = TIMEFRAME_MINUTES | {"1H": 60}


def write_dirty_snapshot(output_dir: Path, seed: int) -> str:
    generator = _SnapshotGenerator(seed)
    for table_name, schema in INPUT_TABLE_SCHEMAS.items():
        rows = list(getattr(generator, table_name)())
        generator.shuffle(rows)
        pq.write_table(make_table(schema, rows), output_dir / f"{table_name}.parquet")
    return str(output_dir)


def _to_utc_datetime(epoch_ms: int) -> datetime:
    return datetime.fromtimestamp(epoch_ms / 1000, UTC)


class _SnapshotGenerator(random.Random):
    """Seeded row generator with one method per input table, named after that table."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self.ids = count(1)
        self.stored = [
            {"symbol": symbol, "timeframe": timeframe, **self.candle(bar, (None,))}
            for symbol, timeframe in product(SYMBOLS, MINUTES_BY_TIMEFRAME)
            for bar in self.bars(
                timeframe,
                (
                    150
                    if timeframe == "1h" or symbol == "ZENTHA"
                    else self.choice([1, 2, 14, 15, 60])
                ),
            )
        ]

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def repeated(self, row: dict) -> list[dict]:
        return [row] * self.choice([1, 1, 1, 1, 2, 3])

    def damaged(
        self, value: float, missing_values: tuple = (None, NAN)
    ) -> float | None:
        return (
            self.choice([*missing_values, 0.0, -value, value * 10])
            if self.chance(0.02)
            else value
        )

    def bars(
        self, timeframe: str, length: int, end_ms: int = SNAPSHOT_MS
    ) -> list[list]:
        """Generate market-correlated random-walk bars with gaps, off-grid times, and sometimes coarse or flat prices."""
        step_ms = MINUTES_BY_TIMEFRAME[timeframe] * MINUTE_MS
        last_open_ms = (
            end_ms
            - (end_ms - GRID_ORIGIN_MS) % step_ms
            + self.choice([-3, -1, 0, 0, 1]) * step_ms
        )
        decimals = self.choice([0, 4, 4, 4])
        volatility_scale = self.choice([0, 1, 1, 1, 1, 1, 1])
        price, bars = self.uniform(50, 150), []
        for open_ms in range(
            last_open_ms - (length - 1) * step_ms, last_open_ms + 1, step_ms
        ):
            open_price = round(price, decimals)
            price *= 1 + volatility_scale * (
                random.Random(open_ms).gauss(-0.001, 0.01) + self.gauss(0, 0.004)
            )
            close = round(price, decimals)
            wick = volatility_scale * round(self.random(), decimals)
            if not self.chance(0.03):
                prices = [
                    open_price,
                    max(open_price, close) + wick,
                    min(open_price, close) - wick,
                    close,
                ]
                bars.append(
                    [
                        open_ms + 7000 * self.chance(0.01),
                        *prices,
                        round(self.uniform(1, 99), 2),
                    ]
                )
        return bars

    def candle(self, bar: list, missing_values: tuple = (None, NAN)) -> dict:
        rsi = (
            self.choice([*missing_values, 30.0, 70.0, 29.125, -1.0, 101.0])
            if self.chance(0.2)
            else self.uniform(0, 100)
        )
        ohlcv = {
            name: self.damaged(value, missing_values)
            for name, value in zip(OHLCV_COLUMNS, bar[1:])
        }
        return {
            "open_time": bar[0],
            **ohlcv,
            "rsi": rsi,
            "local_time": self.choice([None, "2024-01-28 18:00"]),
        }

    def positional(self, bars: list[list]) -> list:
        payload = []
        for bar in bars:
            raw_bar = [
                float(bar[0]),
                *(
                    self.damaged(value) if self.chance(0.5) else value
                    for value in bar[1:]
                ),
            ]
            corrupt_variants = [
                [None],
                [raw_bar[:3]],
                [[]],
                [[NAN, *raw_bar[1:]]],
                [raw_bar, [*raw_bar[:4], bar[4] + 1, 1.0]],
            ]
            payload += self.choice(corrupt_variants) if self.chance(0.04) else [raw_bar]
        return payload

    def delay(self, timeframe: str) -> int:
        return self.choice([0, 0, 1, 2, 40]) * MINUTES_BY_TIMEFRAME[
            timeframe
        ] * MINUTE_MS + self.randrange(999)

    def candles(self):
        return self.stored

    def alerts(self):
        alert_types = ["RSI_UNDER_30", "RSI_UNDER_30", "rsi_under_30"]
        for candle in self.sample(self.stored, len(self.stored) // 4):
            key = {name: candle[name] for name in CANDLE_KEY}
            yield key | {
                "open_time": key["open_time"] + self.chance(0.1),
                "alert_type": self.choice(alert_types),
            }

    def timeframes(self):
        return [
            {"timeframe": timeframe, "minutes": minutes}
            for timeframe, minutes in TIMEFRAME_MINUTES.items()
        ]

    def channels(self):
        for channel, target in [
            ("telegram", "-42"),
            ("discord", 'Búho "de\\noche"'),
            ("Telegram", "7"),
        ]:
            yield {"channel_id": next(self.ids), "channel": channel, "target": target}

    def watchlist(self):
        for instrument in (
            self.sample(PAIRS, len(PAIRS))
            + self.sample(PAIRS, 4)
            + ["ZENTHA/DOLX ", "AÑO", "NONE/"]
        ):
            asset_class = "stock" if self.chance(0.15) else "crypto"
            yield {
                "entry_no": next(self.ids),
                "instrument": instrument,
                "asset_class": asset_class,
            }

    def candle_updates(self):
        arrivals = [
            (bar[0] + self.delay(timeframe), symbol, timeframe, bar)
            for symbol, timeframe in product(SYMBOLS[:3], ["1m", "1h", "1H"])
            for bar in self.bars(timeframe, 70)
            for _ in range(self.randint(1, 3))
        ]
        for index, (submitted_ms, symbol, timeframe, bar) in enumerate(
            sorted(arrivals)
        ):
            row = {
                "revision": index * 50_000,
                "symbol": symbol,
                "timeframe": timeframe,
                "submitted_ms": submitted_ms,
            }
            row |= self.candle(bar) | (
                {"open_time": bar[0] // 1000} if self.chance(0.2) else {}
            )
            yield from self.repeated(
                row | ({self.choice(CANDLE_KEY): None} if self.chance(0.03) else {})
            )

    def exchange_polls(self):
        for pair, timeframe, _ in product(
            PAIRS[:8], ["1m", "5m", "1h", "1H"], range(3)
        ):
            fetched_ms = (
                SNAPSHOT_MS - self.randint(-1, 8) * 30 * MINUTE_MS + self.chance(0.2)
            )
            bars = self.positional(
                self.bars(timeframe, self.choice([0, 16, 30, 30, 30, 30]), fetched_ms)
            )
            response = (
                {"error_text": self.choice([None, "", "<html>"])}
                if self.chance(0.25)
                else {"bars": bars}
            )
            row = {
                "poll_id": next(self.ids),
                "pair": pair,
                "timeframe": timeframe,
                "fetched_ms": fetched_ms,
            }
            yield from self.repeated(row | response)

    def history_pages(self):
        for pair, timeframe, _ in product(
            ["ZENTHA/DOLX", "ZENTHA/AÑO", "1000Ω/DOLX"], ["15m", "1h", "1H"], range(2)
        ):
            backfill = {
                "backfill_id": next(self.ids),
                "pair": pair,
                "timeframe": timeframe,
            }
            bars = self.bars(timeframe, 45)
            for page_no in (
                n for n in range(4) for _ in range(self.choice([0, 1, 1, 1, 2]))
            ):
                page = bars[page_no * 15 : page_no * 15 + 15]
                yield backfill | {
                    "page_id": next(self.ids),
                    "page_no": page_no,
                    "since_ms": (page or bars[-1:])[0][0] + self.chance(0.3),
                    "fetched_ms": SNAPSHOT_MS - self.randrange(4) * HOUR_MS,
                    "bars": None if self.chance(0.08) else self.positional(page),
                }

    def stock_feed(self):
        for ticker, timeframe, _ in product(SYMBOLS[:3], ["1h", "1d"], range(4)):
            fetched_ms = SNAPSHOT_MS - self.choice([0, 1, 20, 70]) * DAY_MS
            download = {
                "download_id": next(self.ids),
                "ticker": ticker,
                "timeframe": timeframe,
                "fetched_ms": fetched_ms,
            }
            bars = [
                bar
                for bar in self.bars(timeframe, 40, fetched_ms)
                for _ in range(1 + self.chance(0.1))
            ]
            for row_no, bar in enumerate(bars):
                prices = {
                    name.title(): self.damaged(value)
                    for name, value in zip(OHLCV_COLUMNS, bar[1:5])
                }
                prices["Volume"] = None if self.chance(0.03) else int(bar[5])
                row = {
                    "row_no": row_no,
                    "bar_time": _to_utc_datetime(bar[0]),
                    "prices": prices,
                }
                null_override = (
                    {self.choice(["bar_time", "prices"]): None}
                    if self.chance(0.05)
                    else {}
                )
                yield from self.repeated(download | row | null_override)

    def ticks(self):
        for pair in PAIRS:
            for bar, _ in product(
                self.bars("5m", 150), range(5 if pair == PAIRS[0] else 1)
            ):
                trade_ms = bar[0] + self.choice([0, 1, 59_999, 60_000])
                delay_ms = (
                    self.choice([-1, 0, 599_999, 600_000, DAY_MS])
                    if self.chance(0.15)
                    else self.randrange(5000)
                )
                trade = {
                    "price": self.damaged(self.choice(bar[1:5])),
                    "size": self.damaged(bar[5]),
                }
                row = {
                    "seq": next(self.ids),
                    "pair": pair,
                    "trade_ms": trade_ms,
                    "received_ms": trade_ms + delay_ms,
                }
                yield from self.repeated(row | trade)

    def lake_rows(self):
        time_column_sets = [
            ["timestamp_ms"],
            ["timestamp_ts"],
            ["date_text"],
            ["date_text", "datetime_ts"],
            [],
        ]
        for symbol, timeframe, suffix in product(
            SYMBOLS[1:5], ["15m", "1h"], ["", "", "", ".tmp"]
        ):
            partition_dir = f"db/{symbol}/{timeframe}/2024/{self.choice(['1', '01'])}/{self.choice(['9', '28', '29'])}"
            path, time_columns = (
                f"{partition_dir}/bars {next(self.ids)}.parquet{suffix}",
                self.choice(time_column_sets),
            )
            for row_no, bar in enumerate(
                self.bars(timeframe, self.choice([3, 60, 60]))
            ):
                date_text = f"{_to_utc_datetime(bar[0]):%Y-%m-%d %H:%M:%S}"
                irregular_dates = [
                    date_text[:10],
                    date_text[:16],
                    "2023-02-30",
                    "NaT",
                    "",
                    date_text.replace(" ", "T"),
                ]
                time_values = {
                    "timestamp_ms": bar[0],
                    "timestamp_ts": _to_utc_datetime(bar[0]),
                    "date_text": (
                        self.choice(irregular_dates) if self.chance(0.2) else date_text
                    ),
                    "datetime_ts": _to_utc_datetime(bar[0] - 6 * HOUR_MS),
                }
                time_fields = {
                    name: time_values[name]
                    for name in time_columns
                    if not self.chance(0.05)
                }
                yield {
                    "file_path": path,
                    "row_no": row_no,
                    **self.candle(bar),
                    **time_fields,
                }
