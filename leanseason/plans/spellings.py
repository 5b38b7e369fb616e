"""Standardise market and commodity names so that spelling variants do not split a price series."""

from __future__ import annotations

import logging
import unicodedata
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    expr,
    first,
    row_number,
    trim,
)

from leanseason.operators.execution import checkpointed, run_concurrently
from leanseason.operators.groups import join_groups
from leanseason.operators.keyed import first_per_key
from leanseason.schemas import COUNTRY_CODE, MARKET_NAME, RAW_PRICES, Field, Table
from leanseason.storage.store import Commit, Store

log = logging.getLogger(__name__)

_MARKET_KEY = ["country_code", "market_name"]
_MARKET_ID = Field("market_id", "bigint", nullable=True)

HARMONISED_PRICES = Table(
    "harmonised_prices",
    (
        *RAW_PRICES.fields[:4],
        _MARKET_ID,
        *RAW_PRICES.fields[4:],
        Field("renamed", "boolean"),
    ),
    RAW_PRICES.key,
    RAW_PRICES.layout,
)

# Audit tables. Commodity replacements apply to all countries, and dropped duplicates keep their original names.
REPLACED_SPELLINGS = Table(
    "replaced_spellings",
    (
        Field("kind", "string"),
        Field("country_code", "string", nullable=True),
        Field("spelling", "string"),
        Field("replacement", "string"),
    ),
)
UNMATCHED_MARKETS = Table(
    "unmatched_markets", (COUNTRY_CODE, MARKET_NAME), key=tuple(_MARKET_KEY)
)
COLLIDED_PRICES = Table("collided_prices", RAW_PRICES.fields, RAW_PRICES.key)


def harmonise(
    store: Store, raw_prices: DataFrame, markets: DataFrame, since: Commit | None = None
) -> dict[str, int]:
    """Write the harmonised prices and the three audit tables in one commit, and return each table's row count.

    Names are matched after trimming, lowercasing and Unicode NFC normalisation. Markets map to the name registered
    for their country, and commodities to their most frequent spelling. Rows that then share a key are deduplicated,
    keeping the earliest ingested. Fails if another run commits concurrently, or has committed after ``since``.
    """
    name_counts = checkpointed(raw_prices.groupBy(*_MARKET_KEY, "commodity").count())
    market_map = checkpointed(_build_market_mapping(name_counts, markets))
    commodity_map = checkpointed(_build_commodity_mapping(name_counts))

    def join_mappings(df: DataFrame) -> DataFrame:
        return join_groups(
            join_groups(df, market_map, _MARKET_KEY), commodity_map, ["commodity"]
        )

    # Duplicates can occur only in series with multiple spellings, where a key has at most one row per spelling.
    series_key = ["country_code", "new_market", "new_commodity"]
    ambiguous = (
        join_mappings(name_counts)
        .groupBy(*series_key)
        .agg(F.count("*").alias("rivals"))
        .filter("rivals > 1")
    )
    mapped = join_groups(join_mappings(raw_prices), ambiguous, series_key, "left")
    window = Window.partitionBy("time", *series_key).orderBy(
        "ingested_at", "market_name", "commodity"
    )
    ranked = checkpointed(
        mapped.filter("rivals IS NOT NULL").withColumn(
            "stays", row_number().over(window) == 1
        )
    )

    deduplicated = mapped.filter("rivals IS NULL").union(
        ranked.filter("stays").drop("stays")
    )
    flagged = deduplicated.withColumn(
        "renamed", expr("new_market <> market_name OR new_commodity <> commodity")
    )
    canonical_names = {
        "market_name": col("new_market"),
        "commodity": col("new_commodity"),
    }
    name_mappings = market_map.selectExpr("'market'", *_MARKET_KEY, "new_market").union(
        commodity_map.selectExpr("'commodity'", "NULL", "commodity", "new_commodity")
    )
    tables = {
        HARMONISED_PRICES: flagged.withColumns(canonical_names),
        REPLACED_SPELLINGS: name_mappings.toDF(*REPLACED_SPELLINGS.columns).filter(
            "spelling <> replacement"
        ),
        UNMATCHED_MARKETS: market_map.filter("market_id IS NULL"),
        COLLIDED_PRICES: ranked.filter("NOT stays"),
    }
    with store.transaction(since) as transaction:
        counts = run_concurrently(
            store.spark,
            *(partial(transaction.replace, *entry) for entry in tables.items()),
        )
    rows_written = {
        table.name: count for table, count in zip(tables, counts, strict=True)
    }
    log.info("Names harmonised: %s", rows_written)
    return rows_written


def _build_market_mapping(name_counts: DataFrame, markets: DataFrame) -> DataFrame:
    """Map each spelling to a ``new_market`` and ``market_id``, preferring an exact match, then the lowest id."""
    normalised = _normalise_name("market_name").alias("form")
    lookup = markets.select(
        "country_code", normalised, "market_id", col("market_name").alias("registered")
    )
    matches = (
        name_counts.select(*_MARKET_KEY)
        .distinct()
        .select("*", normalised)
        .join(lookup, ["country_code", "form"], "left")
    )
    best_matches = first_per_key(
        matches, _MARKET_KEY, [col("registered") != col("market_name"), "market_id"]
    )
    return best_matches.select(
        *_MARKET_KEY,
        "market_id",
        coalesce("registered", "market_name").alias("new_market"),
    )


def _build_commodity_mapping(name_counts: DataFrame) -> DataFrame:
    frequencies = name_counts.groupBy("commodity").agg(F.sum("count").alias("uses"))
    window = Window.partitionBy("form").orderBy(desc("uses"), "commodity")
    normalised = frequencies.withColumn("form", _normalise_name("commodity"))
    return normalised.select(
        "commodity", first("commodity").over(window).alias("new_commodity")
    )


def _normalise_name(column: str) -> Column:
    """Trim, lowercase and NFC-normalise names. Spark lacks Unicode normalisation; the UDF sees only distinct names."""

    @arrow_udf("string")
    def normalise(names: pa.Array) -> pa.Array:
        return pa.array(
            [unicodedata.normalize("NFC", text.lower()) for text in names.to_pylist()],
            pa.string(),
        )

    return normalise(trim(column))
