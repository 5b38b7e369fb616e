"""Explicit schemas, keys and storage layouts of the input and serving tables. Schemas are never inferred."""

from __future__ import annotations

from dataclasses import dataclass

PRICE = "decimal(12,4)"
INDICATOR_VALUE = "decimal(15,4)"
SCORE = "decimal(6,2)"


@dataclass(frozen=True)
class Field:
    """A column with its Spark SQL type. Null and length constraints are checked when ingesting external rows."""

    name: str
    type: str
    nullable: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class Layout:
    """Partitioning by hour, month or year. ``column`` must be truncated to that ``grain`` in UTC.

    Each file is sorted by ``order`` to enable data skipping for filters on those columns.
    """

    column: str
    grain: str
    order: tuple[str, ...] = ()


@dataclass(frozen=True)
class Clustering:
    """Clustering for a fully overwritten table: rows are globally sorted by ``order`` and written in small blocks.

    Filters on the leading columns skip most blocks. Bloom filters do the same for equality filters on ``lookups``.
    """

    order: tuple[str, ...]
    lookups: tuple[str, ...] = ()


@dataclass(frozen=True)
class Table:
    """A table definition: its columns, unique ``key`` and storage layout."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    layout: Layout | None = None
    clustering: Clustering | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def only(self, *names: str) -> Table:
        """Return the table definition projected to the given columns."""
        return Table(self.name, tuple(map(self.field, names)))


TIME = Field("time", "timestamp")
PERIOD = Field("period", "date")
INGESTED_AT = Field("ingested_at", "timestamp")
COUNTRY_CODE = Field("country_code", "string", max_length=3)
MARKET_NAME = Field("market_name", "string", max_length=100)
COMMODITY = Field("commodity", "string", max_length=100)
UNIT = Field("unit", "string", max_length=50)
CURRENCY = Field("currency", "string", max_length=3)
INDICATOR_CODE = Field("indicator_code", "string", max_length=50)
INDICATOR_NAME = Field("indicator_name", "string", max_length=200)
VALUE = Field("value", INDICATOR_VALUE, nullable=True)
PAGE_ID = Field("page_id", "bigint")

# Raw fact tables. A null measure means "not collected" and is kept.

RAW_PRICES = Table(
    "raw_prices",
    (
        TIME,
        COUNTRY_CODE,
        MARKET_NAME,
        COMMODITY,
        UNIT,
        CURRENCY,
        Field("price_local", PRICE, nullable=True),
        Field("price_usd", PRICE, nullable=True),
        INGESTED_AT,
    ),
    key=("time", "country_code", "market_name", "commodity"),
    layout=Layout("time", "month", order=("country_code", "commodity")),
)

RAW_INDICATORS = Table(
    "raw_indicators",
    (TIME, COUNTRY_CODE, INDICATOR_CODE, INDICATOR_NAME, VALUE, INGESTED_AT),
    key=("time", "country_code", "indicator_code"),
    layout=Layout("time", "year", order=("country_code", "indicator_code")),
)

# Staging table: typed batches not yet validated against the raw_prices constraints.
STAGED_PRICES = Table(
    "staged_prices",
    (
        Field("row_id", "bigint"),
        Field("batch_id", "bigint"),
        *(
            Field(f.name, "decimal(18,4)" if f.type == PRICE else f.type, nullable=True)
            for f in RAW_PRICES.fields
        ),
    ),
    key=("row_id",),
)

# Landing tables: unparsed payloads written by the fetchers.

PRICE_PAGES = Table(
    "price_pages",
    (
        PAGE_ID,
        Field("fetch_id", "bigint"),
        Field("country_code", "string"),
        Field("page_no", "int"),
        Field("fetched_at", "timestamp"),
        Field("payload", "string", nullable=True),
    ),
    key=("page_id",),
)

MACRO_PAGES = Table(
    "macro_pages",
    (
        PAGE_ID,
        Field("fetch_id", "bigint"),
        Field("indicator_code", "string"),
        Field("indicator_name", "string"),
        Field("page_no", "int"),
        Field("fetched_at", "timestamp"),
        Field("payload", "string", nullable=True),
    ),
    key=("page_id",),
)

CATALOG_DATASETS = Table(
    "catalog_datasets",
    (
        Field("dataset_id", "bigint"),
        Field("slug", "string"),
        Field("country_code", "string"),
        Field(
            "resources",
            "array<struct<name:string,format:string,url:string>>",
            nullable=True,
        ),
    ),
    key=("dataset_id",),
)

PRICE_FILES = Table(
    "price_files",
    (
        Field("file_id", "bigint"),
        Field("url", "string"),
        Field("country_code", "string"),
        Field("downloaded_at", "timestamp"),
        Field("content", "string", nullable=True),
    ),
    key=("file_id",),
)

# Event logs and reference tables.

INDICATOR_EDITS = Table(
    "indicator_edits",
    (
        Field("edit_id", "bigint"),
        Field("edited_at", "timestamp"),
        TIME,
        Field("country_code", "string"),
        Field("indicator_code", "string"),
        VALUE,
        Field("deleted", "boolean"),
    ),
    key=("edit_id",),
)

API_REQUESTS = Table(
    "api_requests",
    (
        Field("request_id", "bigint"),
        Field("ts", "timestamp"),
        Field("logged_at", "timestamp"),
        Field("handler", "string", nullable=True),
        Field("status_code", "int", nullable=True),
        Field("duration_ms", "double", nullable=True),
        Field("country_param", "string", nullable=True),
        Field("start_param", "string", nullable=True),
        Field("end_param", "string", nullable=True),
    ),
)

CRISIS_REPORTS = Table(
    "crisis_reports",
    (
        Field("report_id", "bigint"),
        Field("country_code", "string"),
        Field("market_name", "string"),
        PERIOD,
        Field("in_crisis", "boolean", nullable=True),
        Field("reported_at", "timestamp"),
    ),
)

MARKETS = Table(
    "markets",
    (
        Field("market_id", "bigint"),
        Field("country_code", "string"),
        Field("market_name", "string"),
        Field("latitude", "double", nullable=True),
        Field("longitude", "double", nullable=True),
    ),
    key=("market_id",),
)

COUNTRIES = Table(
    "countries",
    (
        COUNTRY_CODE,
        Field("iso2", "string", max_length=2),
        Field("country_name", "string"),
        CURRENCY,
        Field("latitude", "double"),
        Field("longitude", "double"),
    ),
    key=("country_code",),
)

# Serving tables: upsert targets for the direct jobs and the mart sync.

SERVED_PRICES = Table(
    "served_prices",
    (
        PERIOD,
        Field("country_code", "string"),
        Field("commodity", "string"),
        Field("unit", "string"),
        Field("currency", "string"),
        Field("avg_price_local", PRICE, nullable=True),
        Field("avg_price_usd", PRICE, nullable=True),
        Field("market_count", "int"),
        Field("null_price_count", "int"),
    ),
    key=("period", "country_code", "commodity"),
)

SERVED_INDICATORS = Table(
    "served_indicators",
    (
        PERIOD,
        COUNTRY_CODE,
        INDICATOR_CODE,
        Field("indicator_name", "string"),
        Field("indicator_value", INDICATOR_VALUE, nullable=True),
        Field("yoy_change_pct", "decimal(10,4)", nullable=True),
    ),
    key=("period", "country_code", "indicator_code"),
)

SERVED_RISK = Table(
    "served_risk",
    (
        PERIOD,
        Field("country_code", "string"),
        Field("price_trend_score", SCORE),
        Field("inflation_score", SCORE),
        Field("risk_score", SCORE),
    ),
    key=("period", "country_code"),
)
