"""Upsert the price revisions that the insert-only load skips."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from leanseason.functions.dates import or_now
from leanseason.operators.execution import checkpointed
from leanseason.operators.keyed import last_per_key
from leanseason.operators.merge import any_field_differs
from leanseason.operators.sieve import divided, prefilter_by_keys
from leanseason.schemas import RAW_PRICES, Field, Table
from leanseason.sources.pages import ARRIVAL_ORDER
from leanseason.sources.price_pages import parse_price_records
from leanseason.storage.layout import collect_periods
from leanseason.storage.store import Store, Transaction
from leanseason.storage.writes import upsert

log = logging.getLogger(__name__)

_PRICE_COLUMNS = ("price_local", "price_usd")
_KEY = list(RAW_PRICES.key)

# Records applied by the latest merge, each labelled as inserted or updated.
PRICE_CHANGES = Table(
    "price_changes",
    (*RAW_PRICES.fields, Field("outcome", "string")),
    key=RAW_PRICES.key,
)


def merge_price_revisions(
    store: Store, pages: DataFrame, loaded_at: datetime | None = None
) -> int:
    """Upsert the latest landed record per key into the raw prices, and return the number of changed rows.

    A revision updates both prices and the ingestion timestamp, and preserves the stored unit and currency.
    """
    source = checkpointed(last_per_key(parse_price_records(pages), _KEY, ARRIVAL_ORDER))

    def merge(transaction: Transaction) -> int:
        target = prefilter_by_keys(
            transaction.read(RAW_PRICES, collect_periods(source, RAW_PRICES)),
            source,
            _KEY,
        ).hint("merge")
        old, new = col("old"), struct(*_PRICE_COLUMNS)
        outcome = when(old.isNull(), "inserted").when(
            any_field_differs(old, new, _PRICE_COLUMNS), "updated"
        )
        changes = (
            source.join(target.select(*_KEY, new.alias("old")), _KEY, "left")
            .withColumns({"outcome": outcome, "ingested_at": lit(or_now(loaded_at))})
            .filter(col("outcome").isNotNull())
        )
        changed_count = transaction.replace(PRICE_CHANGES, changes)
        if changed_count:
            upsert(
                transaction,
                RAW_PRICES,
                transaction.read(PRICE_CHANGES),
                [*_PRICE_COLUMNS, "ingested_at"],
                few_keys=True,
            )
        return changed_count

    changed_count = store.run(merge)
    log.info("%d raw prices inserted or updated", changed_count)
    return changed_count


def read_prices_with_outcome(store: Store) -> DataFrame:
    """Read the raw prices with each row's outcome in the latest merge: ``inserted``, ``updated`` or ``unchanged``."""
    snapshot = store.snapshot()
    outcomes = snapshot.read(PRICE_CHANGES).select(*_KEY, "outcome")
    candidates, unmatched = divided(snapshot.read(RAW_PRICES), outcomes, _KEY)
    labelled = candidates.join(outcomes.hint("merge"), _KEY, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    return labelled.fillna({"outcome": "unchanged"})
