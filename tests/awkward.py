"""A synthetic dataset full of edge cases that are rare in real tables.

Values are drawn from short lists, so rounding ties, exact thresholds, zero baselines, duplicate keys and
near-identical names occur frequently. Some pages and files are deliberately malformed.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import timedelta
from itertools import product

from leanseason import schemas
from leanseason.marts.indicators import INFLATION
from leanseason.schemas import Table
from tests import build

COUNTRY_CODES = ("XAB", "XBE", "XJM", "xab")
MARKETS = (
    "Port",
    "port",
    "Port ",
    'Gare, "Sud"',
    "Écluse",
    "E\N{COMBINING ACUTE ACCENT}cluse",
)
COMMODITIES = ("Barley", "Sugar, brown", " Yam", "Line\nbreak")
PRICES = (None, 0, -1, 0.1, 1, 1, 1, 1.05, 1.1, 0.95, 1.2, 1.0001, 1.1665, 5, 20)
RATES = (None, 0, -100, -3, 2, 4, 4.0025, 4.0075, 8, 12.5, 12.4975, 1.001, 32, 25)


def tables(seed: int = 7) -> dict[Table, list[dict]]:
    rng = random.Random(seed)
    return {
        schemas.RAW_PRICES: _generate_raw_prices(rng),
        schemas.RAW_INDICATORS: [
            build.indicator(
                year, rng.choice(RATES), country_code=code, indicator_code=indicator
            )
            for year, code, indicator in product(
                range(2008, 2025), COUNTRY_CODES, (INFLATION, INFLATION.lower(), "")
            )
            if rng.random() < 0.85
        ],
        schemas.PRICE_PAGES: _generate_price_pages(rng),
        schemas.MACRO_PAGES: _generate_macro_pages(rng),
        schemas.CATALOG_DATASETS: [
            *(
                build.dataset(n, ("XLSX", "other"), ("cSv", f"file-{n % 6}"))
                for n in range(8)
            ),
            build.dataset(8, (" CSV", "file-6"), (None, "file-7")),
            build.dataset(9, ("CSV", None), ("CSV", "file-7")),
            build.dataset(10, resources=None),
            build.dataset(11, resources=[None]),
        ],
        schemas.PRICE_FILES: [
            build.price_file(n, _generate_csv_text(rng) if n else None)
            for n in range(8)
        ],
        schemas.SERVED_PRICES: [
            build.served_price(month) for month in build.months("2023-06", 24)
        ],
        schemas.INDICATOR_EDITS: _generate_edits(rng),
        schemas.API_REQUESTS: _generate_requests(rng),
        schemas.CRISIS_REPORTS: 2
        * [
            build.report(n, month, rng.choice((True, False, None)), market_name=market)
            for n, (month, market) in enumerate(
                product(build.months("2023-01", 26), (*MARKETS, "Unknown"))
            )
        ],
        schemas.MARKETS: [
            build.market(
                n,
                rng.choice((0.0, 0.2, 0.4, 91.0, None)),
                rng.choice((179.95, -179.95)),
            )
            | {"country_code": code, "market_name": market}
            for n, (code, market) in enumerate(product(COUNTRY_CODES, MARKETS))
        ],
        schemas.COUNTRIES: [
            build.country(code) for code in ("XAB", "XBE", "XJM", "XON", "XNU", "XNO")
        ],
    }


def _generate_raw_prices(rng: random.Random) -> list[dict]:
    rows = [
        build.price(
            month,
            rng.choice(PRICES),
            price_usd=build.to_decimal(rng.choice(PRICES[:-2])),
            country_code=code,
            market_name=market,
            commodity=commodity,
            unit=rng.choice(("KG", "KG", "KG", "KG", "kg", "")),
            ingested_at=build.at(f"{month}-01")
            + timedelta(days=rng.choice((-3, 31, 31, 31, 130))),
        )
        for month, code, market, commodity in product(
            build.months("2022-06", 29), COUNTRY_CODES, MARKETS, COMMODITIES
        )
        if rng.random() < (0.9 if code == "XAB" else 0.08)
    ]
    return [
        *rows,
        build.price("2018-12", "99999999.9999"),
        build.price("2024-09", 1, country_code="XON"),
        *build.monthly_prices("2024-07", [0, 0, None, 0], country_code="XNU"),
    ]


def _generate_price_pages(rng: random.Random) -> list[dict]:
    edge_cases = (
        {"date": "2023-02-29"},
        {"date": "0000-01-01"},
        {"date": "2024-1-05"},
        {"date": None},
        {"mktName": ""},
        {"mktName": " "},
        {"currName": "FRANC"},
        {"price": "350"},
        {"price": True},
        {"price": 99999999.99995},
        {"usdprice": [1]},
    )

    def generate_record() -> dict | None:
        fields = build.price_record(
            date=rng.choice(
                (
                    "2022-12-31T23:30:00-05:00",
                    "2023-01-01",
                    "2024-10-31",
                    "2024-12-31",
                    "2025-01-01",
                )
            ),
            mktName=rng.choice(MARKETS),
            price=rng.choice((None, 1, 1.00005, -1.00005, 1.1, 1e-7)),
            usdprice=rng.choice((None, 1, 1.1)),
        )
        return rng.choices(
            (fields, fields | rng.choice(edge_cases), None), (30, 10, 1)
        )[0]

    pages = [
        build.price_page(
            n,
            *(generate_record() for _ in range(rng.randrange(9))),
            total=rng.choice((4, 12)),
            fetch_id=n % 5,
            country_code=rng.choice(COUNTRY_CODES),
            page_no=rng.randint(1, 3),
            fetched_at=build.at(f"2024-12-0{rng.randint(1, 2)}T23:59:59"),
        )
        for n in range(60)
    ]
    malformed_payloads = (
        None,
        "",
        "[]",
        "{}",
        '{"records":null}',
        "<html>",
        '{"records":[]} x',
        pages[1]["payload"][:-1],
    )
    last_day = build.at("2024-12-03")
    return pages + [
        build.price_page(100 + n, payload=text, fetch_id=n, fetched_at=last_day)
        for n, text in enumerate(malformed_payloads)
    ]


def _generate_macro_pages(rng: random.Random) -> list[dict]:
    edge_cases = (
        {"date": "2021Q3"},
        {"date": "2021.0"},
        {"date": "0"},
        {"date": "1"},
        {"date": "9999"},
        {"date": ""},
        {"countryiso3code": "XABC"},
        {"indicator": None},
        {"value": ".."},
        {"value": 1e11},
        {"value": 0.000001},
    )

    def generate_record() -> dict:
        fields = build.macro_record(
            date=rng.choice(("1999", "2020", "2022", " 2023 ", 2024, "2025")),
            countryiso3code=rng.choice(COUNTRY_CODES),
            indicator={
                "id": rng.choice((INFLATION, "NEW")),
                "value": rng.choice(("One name", "Another")),
            },
            value=rng.choice((*RATES, 2.000001, 2.000003, 4.00245, 4.00251)),
        )
        return fields | rng.choice(edge_cases) if rng.random() < 0.25 else fields

    pages = [
        build.macro_page(
            n,
            *(generate_record() for _ in range(8)),
            pages=3,
            fetch_id=n % 7,
            page_no=rng.randint(1, 4),
        )
        for n in range(30)
    ]
    malformed_payloads = (
        None,
        "{}",
        '[{"message":"Paused"}]',
        '[{"pages":0},null]',
        '[{"pages":"2"},[]]',
        '[{"pages":2},[',
    )
    return pages + [
        build.macro_page(100 + n, payload=text, fetch_id=10 + n)
        for n, text in enumerate(malformed_payloads)
    ]


def _generate_csv_text(rng: random.Random) -> str:
    values_by_column = {
        "date": (
            "",
            "2019-12-15",
            "2023-12-15",
            "2024-01-15",
            "2024-02",
            "2024-13-01",
            "#date",
        ),
        "mp_year": ("2024", " 2023"),
        "mp_month": ("1", "03", "4", "May"),
        "cm_name": ("", *COMMODITIES),
        "cmName": COMMODITIES,
        "mktName": ("", *MARKETS),
        "um_name": ("", "\tKG ", "Sack"),
        "cur_name": ("", " ", "QAB"),
        "mp_price": (
            "",
            "1",
            "1.0001",
            " 1.10005 ",
            "1.2",
            "0",
            "n/a",
            "NaN",
            "1,250.5",
            "1e9",
        ),
        "price": ("1.05", "1e0"),
    }
    header = rng.sample(sorted(values_by_column), len(values_by_column))
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(("\n", "\r\n")))
    writer.writerow(header)
    for _ in range(40):
        writer.writerow(
            [rng.choice(values_by_column[name]) for name in header][
                : rng.choice((0, 8, 10, 10, 10))
            ]
        )
    return rng.choice(("", "\N{BYTE ORDER MARK}")) + buffer.getvalue()


def _generate_edits(rng: random.Random) -> list[dict]:
    timestamps = (
        "2024-11-20",
        "2024-12-01",
        "2024-12-01T00:00:01",
        "2025-01-15",
        "2025-02-10",
        "2025-03-09",
    )
    return [
        build.edit(
            n, rng.choice(timestamps), rng.choice((None, 2, 4)), rng.randint(2022, 2026)
        )
        | {"country_code": rng.choice(COUNTRY_CODES), "deleted": rng.random() < 0.25}
        for n in range(120)
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    bounds = (
        None,
        None,
        "2023-01-01",
        "2024-02-29",
        "2023-02-29",
        "2023-1-1",
        " 2010",
        "+2010",
        "1999",
        "9" * 40,
    )
    rows = [
        build.request(
            n,
            rng.choice(
                ("12:54:45", "12:59:44.999999", "12:59:45", "13:00:00", "13:04:59")
            ),
            logged_at=build.at("2024-12-06T14:00")
            + timedelta(minutes=rng.randrange(180)),
            handler=rng.choice(
                (None, "none", "/v1/food-prices", "/v1/inflation", "/v1/compare")
            ),
            status_code=rng.choice((None, 200, 200, 499, 500, 599, 600)),
            duration_ms=rng.choice(
                (None, float("nan"), -1.0, 0.0, 100.0, 100.0, 100.5, 500.0, 1000.5)
            ),
            country_param=rng.choice((None, "XNO", *COUNTRY_CODES)),
            start_param=rng.choice(bounds),
            end_param=rng.choice(bounds),
        )
        for n in range(600)
    ]
    return rows + rng.sample(rows, 100)
