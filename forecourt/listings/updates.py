"""Apply a change data capture (CDC) feed of inserts, updates and deletes to a ledger of raw ads.

The ledger retains invalid ads, because an update may fix them and they count toward
``repeated_vin``. Deletes are stored as tombstones, so a late-arriving older update cannot restore
a deleted ad.
"""

from pyspark.sql import DataFrame

from forecourt.functions.sql import struct
from forecourt.listings.features import POSTING_DAY
from forecourt.listings.quality import with_posting_time
from forecourt.operators.frames import aggregate, derive, project
from forecourt.operators.lookups import semi_join, anti_join
from forecourt.sources.schemas import LISTING, LISTING_UPDATE

IS_REMOVAL = "change_kind <=> 'remove'"

_CDC_COLUMNS = ("update_id", "change_kind", "crawled_at")
_RECENCY_KEY = struct("crawled_at", "update_id")


def start_ledger(raw: DataFrame) -> DataFrame:
    """Build the initial ledger from a raw crawl, with null CDC columns."""
    null_cdc_columns = {
        name: f"CAST(NULL AS {LISTING_UPDATE[name]})" for name in _CDC_COLUMNS
    }
    return _to_ledger_rows(project(raw, *LISTING, **null_cdc_columns))


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each id, by ``crawled_at`` and then ``update_id``."""
    fields = struct(*(name for name in (*LISTING, *_CDC_COLUMNS) if name != "id"))
    return project(
        aggregate(updates, ["id"], ad=f"max_by({fields}, {_RECENCY_KEY})"), "id", "ad.*"
    )


def effective_updates(updates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the rows to upsert: each id's latest update, if newer than its ledger version."""
    current_versions = project(
        ledger.filter("update_id IS NOT NULL"), "id", held=_RECENCY_KEY
    )
    candidates = get_latest_updates(updates).join(current_versions, "id", "left")
    return _to_ledger_rows(
        candidates.filter(f"held IS NULL OR {_RECENCY_KEY} > held").drop("held")
    )


def get_active_ads(ledger: DataFrame) -> DataFrame:
    """Return the ledger's current raw ads, without tombstones or CDC columns."""
    return ledger.filter(f"NOT {IS_REMOVAL}").drop(*_CDC_COLUMNS)


def diff_ledgers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the id, VIN and posting day of rows added or replaced between ledger snapshots."""
    is_updated = "update_id IS NOT NULL"
    columns = ("id", "vin", "posting_day")
    upserted = after.filter(is_updated).join(
        before.filter(is_updated), "update_id", "left_anti"
    )
    replaced = semi_join(project(before, *columns), upserted, "id")
    return project(upserted, *columns).union(project(replaced, *columns)).distinct()


def find_ids_to_reclean(ads: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the ids whose clean rows may be affected by the changes from :func:`diff_ledgers`.

    Besides the changed ids, this includes any ad that is the only unchanged one with a VIN found
    in ``changes``, because its ``repeated_vin`` flag may have flipped.
    """
    unchanged_ads = anti_join(project(ads, "id", "vin"), changes, "id")
    singleton_vins = aggregate(
        unchanged_ads, ["vin"], copies="count(*)", id="min(id)"
    ).filter("copies = 1")
    affected_ads = singleton_vins.join(project(changes, "vin").distinct(), "vin")
    return project(changes, "id").union(project(affected_ads, "id")).distinct()


def _to_ledger_rows(ads: DataFrame) -> DataFrame:
    # Cluster by day, so that refreshing a few days can skip most of each file.
    ledger_rows = derive(with_posting_time(ads), posting_day=POSTING_DAY)
    return ledger_rows.sortWithinPartitions("posting_day")
