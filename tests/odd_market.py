"""A small market dataset with schema-valid edge cases in every table.

All tickers, prices, files and data quality issues are synthetic test data.
"""

import math
from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random

from barwright.functions.bars import MEASURES, PRICES
from barwright.schemas import SCHEMAS, STORED_BAR
from tests.rows import make_bar, write_parquet

TRADING_DAYS = [
    d
    for n in range(640)
    if (d := date(2021, 3, 1) + timedelta(n)).weekday() < 5 and n % 45
]
NEW_DAYS = [date(2022, 12, 1), date(2022, 12, 30), date(2023, 1, 2), date(2023, 1, 3)]
INVALID_PRICES = (math.nan, math.inf, -math.inf, 0.0, -3.0)

# These characters sort in opposite orders by code point and by UTF-16 code unit.
WIDE_LETTER, EMOJI = "Ａ", "\U0001f4c8"

_FUNDS = ("zuva", "brk.b", "x-y")
_WIDE_SCHEMA = {
    "date": "timestamp_ntz",
    **{
        f"{measure}__{fund}": "double"
        for measure in sorted(MEASURES)
        for fund in _FUNDS
    },
    "pull_id": "bigint",
}
_ALL_SCHEMAS = {**SCHEMAS, "raw_market_prices": STORED_BAR, "wide_feed": _WIDE_SCHEMA}


def write_empty_market(output_dir: Path) -> str:
    for table, schema in _ALL_SCHEMAS.items():
        write_parquet(output_dir / f"{table}.parquet", [], schema)
    return str(output_dir)


def write_edge_case_market(output_dir: Path, seed: int = 0) -> str:
    """Write each table as a directory of two Parquet files, with the rows in random order."""
    rng = Random(seed)
    closes = _generate_closes(rng)
    feed, downloads = _feed(rng, closes)
    tables = {
        "raw_market_prices": _store(rng, closes),
        "securities": _generate_securities(closes),
        "price_feed": feed,
        "downloads": downloads,
        "wide_feed": _generate_wide_feed(rng),
        "feed_files": _files(),
        "corporate_actions": _generate_corporate_actions(rng, list(closes)),
        "portfolios": _generate_portfolios(),
        "portfolio_trades": _generate_trades(rng, list(closes)),
        "econ_observations": _generate_releases(rng),
        "company_facts": _generate_facts(rng),
    }
    for table, rows in tables.items():
        rng.shuffle(rows)
        for part in (0, 1):
            path = output_dir / f"{table}.parquet" / f"part-{part}.parquet"
            write_parquet(path, rows[part::2], _ALL_SCHEMAS[table])
    return str(output_dir)


def _generate_closes(rng: Random) -> dict[str, dict[date, float]]:
    def sample_returns(stddev: float) -> list[float]:
        return [rng.gauss(0, stddev) for _ in TRADING_DAYS]

    def build_prices(
        *return_components: list[float], days: list[date] = TRADING_DAYS
    ) -> dict[date, float]:
        price, history = 50.0, {}
        for day, *returns in zip(TRADING_DAYS, *return_components, strict=True):
            history[day] = price = round(price * (1 + sum(returns)), 4)
        return {day: history[day] for day in days}

    market_returns = sample_returns(0.01)
    shared_returns = sample_returns(0.004)
    closes = {
        "ZUVA": build_prices(market_returns),
        "ZUVI": build_prices(
            market_returns,
            sample_returns(0.008),
            days=TRADING_DAYS[:200] + TRADING_DAYS[203:],
        ),
        "ZUVB": build_prices(sample_returns(0.003)),
        "zuva": build_prices(market_returns),
        "ZUVA ": build_prices(market_returns, shared_returns),
        "CHAIN": build_prices(market_returns, shared_returns, shared_returns),
        "": build_prices(sample_returns(0.02), days=TRADING_DAYS[100:]),
        WIDE_LETTER: build_prices(market_returns, sample_returns(0.002)),
        EMOJI: build_prices(market_returns, sample_returns(0.002)),
        "HEDGE": build_prices(
            [-daily_return for daily_return in market_returns], sample_returns(0.001)
        ),
        "GAPS": build_prices(
            sample_returns(0.03),
            days=sorted(rng.sample(TRADING_DAYS[:150] + TRADING_DAYS[230:], 250)),
        ),
        "DIRTY": build_prices(sample_returns(0.02)),
        "WILD": build_prices(sample_returns(0.12)),
        "GONE": build_prices(sample_returns(0.01), days=TRADING_DAYS[:120]),
        "UNLISTED": build_prices(
            sample_returns(0.01), days=TRADING_DAYS[300:320] + TRADING_DAYS[322:]
        ),
        "LATE": build_prices(sample_returns(0.01), days=TRADING_DAYS[-30:]),
        "ONE": build_prices(sample_returns(0.01), days=TRADING_DAYS[-1:]),
        "TWO": build_prices(sample_returns(0.01), days=TRADING_DAYS[10:12]),
        "CASH": dict.fromkeys(TRADING_DAYS, 1.0),
        "COINS": dict.fromkeys(TRADING_DAYS, 1.0),
        "DOUBLING": {
            day: 2.0 ** (n - 40) for n, day in enumerate(TRADING_DAYS[100:165])
        },
    }
    # The price is constant throughout the overlap with GONE, but varies later.
    closes["HALTED"] = build_prices([0.0] * 130 + sample_returns(0.02)[130:])
    return closes


def _store(rng: Random, closes: dict[str, dict[date, float]]) -> list[dict]:
    rows = [
        make_bar(ticker, day, close, volume=rng.choice((0, 100, 2**40)))
        for ticker, history in closes.items()
        for day, close in history.items()
    ]
    for row in rng.sample([row for row in rows if row["ticker"] == "DIRTY"], 120):
        row[rng.choice(PRICES)] = rng.choice(INVALID_PRICES)
    sunday = date(2022, 5, 15)
    return [
        *rows,
        make_bar("NEVER", sunday, math.nan),
        make_bar("OLD", date(2019, 6, 3)),
    ]


def _generate_securities(closes: dict[str, dict[date, float]]) -> list[dict]:
    tickers = [t for t in closes if t != "UNLISTED"] + [
        "OLD",
        "NEW",
        "BAD",
        "SILENT",
        "NEVER",
    ]
    asset_classes = ("stock", "equity_fund", None, "unknown", "all", "Stock")
    benchmarks = ("ZUVA", "ZUVA", "CASH", "GAPS", None, "ABSENT", "DIRTY", "DOUBLING")
    return [
        {
            "ticker": ticker,
            "list_position": 2**33 + n // 2,
            "active": ticker not in ("BAD", "SILENT", "NEVER", "DIRTY", "DOUBLING"),
            "asset_class": (
                "money_market" if ticker in ("CASH", "COINS") else asset_classes[n % 6]
            ),
            "sector": ("all", None, "energy")[n % 3],
            "peer_group_id": None if n % 7 == 2 else 2**33 + (n % 10 == 1),
            "benchmark_ticker": benchmarks[n % 8],
        }
        for n, ticker in enumerate(tickers)
    ]


def _feed(
    rng: Random, closes: dict[str, dict[date, float]]
) -> tuple[list[dict], list[dict]]:
    batches = [
        [make_bar(ticker, day, history[day]) for day in list(history)[-3:]]
        + [make_bar(ticker, day, 100.1234565) for day in NEW_DAYS]
        for ticker, history in {**closes, "OLD": {}}.items()
    ]
    batches += [
        [make_bar("GAPS", day) for day in TRADING_DAYS[140:160]],
        [make_bar("LATE", day, 257.9819295) for day in TRADING_DAYS[-35:-28]],
        [
            make_bar("NEW", day)
            for day in (date(2019, 12, 31), date(2020, 1, 1), TRADING_DAYS[5])
        ],
        [
            make_bar(
                "NEW",
                TRADING_DAYS[6],
                high=math.inf,
                adj_close=math.inf,
                volume=2.0**62,
            )
        ],
        [
            make_bar("ZUVB", day, closes["ZUVB"][day], adj_close=7.0)
            for day in TRADING_DAYS[50:60]
        ],
        [
            make_bar("UNLISTED", TRADING_DAYS[320], low=-1.0),
            make_bar("ZUVI", TRADING_DAYS[201], volume=-0.0),
        ],
        [
            make_bar("ZUVA", NEW_DAYS[0], rng.choice((9.0, 9.0000001, 8.0)))
            for _ in range(120)
        ],
        [
            make_bar(None, 400),
            make_bar(None, 400, close=math.nan),
            make_bar(None, 400, close=None),
        ],
        [
            make_bar("BAD", None),
            make_bar("BAD", None),
            *(make_bar(None, None) for _ in range(30)),
        ],
    ]
    overrides = [
        {name: value}
        for name in MEASURES
        for value in (None, *INVALID_PRICES, 4e-7, 1e303)
    ]
    overrides += [{"volume": volume} for volume in (1.5, 2.0**63, -(2.0**63))]
    overrides += [
        {"open": 12.5000004},
        {"close": 12.5000006},
        {"open": 0.0, "low": 0.0},
    ]
    batches += [
        [make_bar("BAD", day, **override)]
        for day, override in zip(TRADING_DAYS, overrides, strict=False)
    ]
    batches += [[make_bar("BAD", day) for day in TRADING_DAYS[:30:3]]]
    batches += [[make_bar("ZUVB", NEW_DAYS[0], open=None)], []]

    feed, downloads = [], []
    for batch_index, batch in enumerate(batches):
        download_id = 2**33 + batch_index
        fetched_at = datetime(2022, 12, 31, 21, 59, 59, 999999) + timedelta(
            minutes=20 * batch_index
        )
        if batch_index < 3:
            fetched_at = datetime(2022, 12, 15, 19) + timedelta(
                microseconds=batch_index - 1
            )
        for row in batch:
            ids = {"feed_id": 2**40 + len(feed), "download_id": download_id}
            feed.append({**ids, "fetched_at": fetched_at, **row})
        requested = [row["ticker"] for row in batch[:2]]
        request = {
            "requested_at": fetched_at,
            "start_date": TRADING_DAYS[0],
            "end_date": NEW_DAYS[-1],
        }
        tickers = rng.choice(
            (
                requested,
                requested,
                requested,
                [*requested, None],
                [*requested, "SILENT"],
                [],
            )
        )
        if batch_index % 11 != 10:
            downloads.append(
                {"download_id": download_id, **request, "tickers": tickers}
            )
    downloads.append({**downloads[0], "download_id": 2**34, "tickers": []})
    downloads.append(
        {**downloads[0], "download_id": 2**35, "tickers": ["A"], "error_text": "down"}
    )
    return feed, downloads


def _generate_wide_feed(rng: Random) -> list[dict]:
    rows = []
    for n in range(60):
        timestamp = datetime.combine(
            TRADING_DAYS[n % 7], time(23, 30) if n % 5 else time()
        )
        row = {"pull_id": 2**33 + n // 4, "date": timestamp if n % 13 else None}
        for fund in _FUNDS:
            bar = make_bar(fund, 0, rng.uniform(1, 300))
            row |= {f"{measure}__{fund}": bar[measure] for measure in MEASURES}
        corrupt_column = f"{rng.choice(MEASURES)}__{rng.choice(_FUNDS)}"
        rows.append(
            row | {corrupt_column: rng.choice((None, 1.5, 2.0**63, *INVALID_PRICES))}
        )
    return rows + rows[:5]


def _files() -> list[dict]:
    def make_header(ticker: str) -> str:
        return f"Price,Open,High,Low,Close,Adj Close,Volume\nTicker{f',{ticker}' * 6}\nDate,,,,,,\n"

    valid_line = "2022-12-01,2,3,1,2,2.1234565,100\n"
    price_strings = (
        "+2.",
        ".25e1",
        "2E+0",
        "NaN",
        "nan",
        "",
        " 2",
        "2d",
        "0x2p0",
        "inf",
        "-",
        "٢",
    )
    date_strings = (
        "2022-12-02 23:00:00-05:00",
        "2022-02-30",
        "",
        "NaN",
        "2022-1-5",
        " 2022-12-05",
    )
    bodies = [
        None,
        "",
        "<html>Too many requests</html>",
        make_header("A"),
        "Price\nTicker\nDate\n2022-12-01",
        make_header("A").lower() + valid_line,
        "Prices" + make_header("A")[5:] + valid_line,
        make_header("A") + valid_line,
        make_header("A")
        + valid_line.replace("100", "200")
        + valid_line.replace("-01", "-02"),
        "\r\n\n" + (make_header("BRK.B") + valid_line).replace("\n", "\r\n\r\n"),
        make_header(EMOJI)
        + "".join(f"{day},2,3,1,2,2,1e3\n" for day in TRADING_DAYS + NEW_DAYS),
        make_header("TWICE") + valid_line + valid_line,
        make_header("HALF") + valid_line.replace("100", "0.5"),
        make_header("CUT") + valid_line + "2022-12-02,2,3",
        make_header("LONG") + valid_line.replace("100", "100,junk,more"),
        "Price,Volume,Close,Close,Dividends,Low,High,Open,Adj Close\n"
        "Ticker,B,B,B,B,B,B,B,B\nDate\n2022-12-01,7,2,n/a,n/a,1,3,2,2",
        make_header("C")
        .replace("Volume", "Volume,Dividends")
        .replace("C\n", "C,D,,E\n")
        + valid_line,
        *(
            make_header(f"C{n}") + valid_line + f"2022-12-02,{x},3,1,2,2,1\n"
            for n, x in enumerate(price_strings)
        ),
        *(
            make_header(f"D{n}") + valid_line + f"{x},2,3,1,2,2,1\n"
            for n, x in enumerate(date_strings)
        ),
    ]
    landed_at = datetime(2022, 12, 6)
    return [
        {
            "file_id": 2**33 + n,
            "file_name": f"{n}.csv",
            "landed_at": landed_at,
            "body": body,
        }
        for n, body in enumerate(bodies)
    ]


def _generate_random_date(rng: Random) -> date:
    return TRADING_DAYS[0] + timedelta(rng.randrange(-20, 670))


def _add_ids_and_duplicates(rows: list[dict], id_column: str) -> list[dict]:
    """Assign sequential IDs and duplicate every fifth row."""
    rows = [{id_column: 2**33 + n, **row} for n, row in enumerate(rows)]
    return rows + rows[::5]


def _generate_corporate_actions(rng: Random, tickers: list[str]) -> list[dict]:
    rows = [
        {
            "ticker": "ZUVA" if n < 30 else rng.choice([*tickers, "ABSENT"]),
            "ex_date": TRADING_DAYS[80] if n < 30 else _generate_random_date(rng),
            "action_type": rng.choice(("split", "dividend", "dividend", "Split")),
            "amount": rng.choice(
                (0.1, 0.3, 1.0, 2.0, 3.0, 1e6) * 3 + (None, *INVALID_PRICES)
            ),
            "announced_at": datetime(2022, 1, 1),
        }
        for n in range(200)
    ]
    return _add_ids_and_duplicates(rows, "action_id")


def _generate_portfolios() -> list[dict]:
    allocations = (
        None,
        [],
        [("stock", 0.5), ("stock", 0.25), ("unknown", -0.1)],
        [("bond_fund", 0.0), (None, 0.5), ("stock", None), ("all", math.nan), None],
    )
    benchmarks = ("ZUVA", "GAPS", None, "ABSENT", "LATE", "CASH", "ONE")
    return [
        {
            "portfolio_id": 2**33 + n,
            "benchmark_ticker": benchmarks[n % 7],
            "targets": allocations[n % 4],
        }
        for n in range(1, 17)
    ]


def _generate_trades(rng: Random, tickers: list[str]) -> list[dict]:
    def make_trade(
        portfolio: int,
        ticker: str,
        trade_date: date,
        quantity: int,
        price: float | None,
    ) -> dict:
        booking_fields = {
            "portfolio_id": 2**33 + portfolio,
            "booked_at": datetime(2022, 12, 1),
        }
        return {
            **booking_fields,
            "ticker": ticker,
            "trade_date": trade_date,
            "quantity": quantity,
            "price": price,
        }

    ticker_pool = (
        [t for t in tickers if t != "DOUBLING"]
        + ["ABSENT", "NEVER", "OLD"]
        + ["ZUVA"] * 8
    )
    rows = [
        make_trade(
            max(0, rng.randrange(-5, 11)),
            rng.choice(ticker_pool),
            _generate_random_date(rng),
            rng.choice((10, 10, 30, -10, -20, 0)),
            rng.choice((40.0, 50.0, 60.0) * 5 + (None, *INVALID_PRICES)),
        )
        for _ in range(260)
    ]
    rows += [
        make_trade(11, "ZUVA", TRADING_DAYS[3], 5, 50.0),
        make_trade(11, "ZUVA", TRADING_DAYS[90], -5, 55.0),
        make_trade(12, "CASH", TRADING_DAYS[0], 2**33, 1.0),
        make_trade(13, "ZUVA", NEW_DAYS[1], 1, 50.0),
        make_trade(14, "ZUVA", TRADING_DAYS[10], 3, 50.0),
    ]
    return _add_ids_and_duplicates(rows, "trade_id")


def _generate_releases(rng: Random) -> list[dict]:
    invalid_readings = (
        None,
        "",
        ".",
        "n/a",
        "1e3",
        "2.",
        ".5",
        "3\n",
        "\t3",
        "٣",
        "NaN",
    )
    rows = []
    for series in (
        "POLICY_RATE",
        "LONG_YIELD",
        "JOBLESS_RATE",
        "PRICE_INDEX",
        "price_index",
    ):
        for month in range(16 if series == "POLICY_RATE" else 0, 36):
            for _ in range(rng.choice((1, 2, 3, 3))):
                obs_date = date(
                    2020 + month // 12, month % 12 + 1, rng.choice((1, 1, 1, 15))
                )
                level = {
                    "PRICE_INDEX": 0 if month == 20 else 100 + month / 4 + rng.random(),
                    "JOBLESS_RATE": month / 10,
                }.get(series, rng.choice((-0.25, 1, 1.5)))
                reading = rng.choice(
                    (f"{level:.2f}", f" {level:+.2f}  ") * 22 + invalid_readings
                )
                released_on = obs_date + timedelta(rng.choice((35, 35, 65, 400)))
                date_fields = {"obs_date": obs_date, "released_on": released_on}
                rows.append({"series_code": series, **date_fields, "reading": reading})
    return _add_ids_and_duplicates(rows, "obs_id")


def _generate_facts(rng: Random) -> list[dict]:
    rows = [
        {
            "ticker": ticker,
            "concept": concept,
            "period_end": (period_end := date(2020, 3, 31) + timedelta(91 * quarter)),
            "amount": rng.choice((1e6, 2e6, 5e6, -1e6) * 6 + (None, *INVALID_PRICES)),
            "filed_on": period_end + timedelta(rng.choice((30, 30, 45, 200, 500))),
        }
        for ticker in ("ZUVA", "GAPS", "DIRTY", "ABSENT")
        for concept in (
            "revenue",
            "net_income",
            "equity",
            "shares",
            "Shares",
            "own_tag",
        )
        for quarter in range(11)
        for _ in range(rng.choice((0, 1, 2, 2, 3, 3)))
    ]
    return _add_ids_and_duplicates(rows, "fact_id")
