"""Jobs over the life of stored posts: archiving old ones, erasing accounts, merging small files."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.functions import event_time
from plover.operators.erasure import sized
from plover.plans.catalog import stored_columns
from plover.plans.history import summaries
from plover.schemas import ANALYTICS, ARCHIVE, ARCHIVE_SCHEMA, BASE_TABLES, ERASED, ERASED_SCHEMA, PROCESSED, RAW
from plover.sources.store import BATCH_COLUMN, ParquetStore


def _labels(rows: DataFrame) -> list[int]:
    """The batches that hold any of the rows; there are few batches beside rows."""
    return [r[0] for r in rows.select(BATCH_COLUMN).distinct().collect()]


def archive_old_posts(store: ParquetStore, before: dt.datetime) -> DataFrame:
    """Move raw posts older than ``before`` to the archive; returns the archive.

    The archive gets the posts first, and only those it lacks: its own rows stay as they are. Then the raw table's
    batches that hold old posts are written without them. A run that stopped in between is finished by the next one.
    Posts without a valid time stay.
    """
    for name in (RAW.table, ARCHIVE):
        store.in_batches(name)
    store.create_if_absent(ARCHIVE, ARCHIVE_SCHEMA)
    raw = store.read_batches(RAW.table)
    is_old = F.coalesce(event_time(RAW.time_column) < F.lit(before), F.lit(False))
    missing = raw.where(is_old).join(store.read(ARCHIVE).select(RAW.post_id), RAW.post_id, "left_anti")
    missing = missing.select(*ARCHIVE_SCHEMA.names)
    if not missing.isEmpty():
        store.append(missing, ARCHIVE)
    labels = _labels(raw.where(is_old))
    store.rewrite_batches({RAW.table: (raw.where(~is_old & F.col(BATCH_COLUMN).isin(labels)), labels)})
    return store.read(ARCHIVE)


def erase_accounts(store: ParquetStore, accounts: DataFrame) -> DataFrame:
    """Remove all posts and analytics rows of the accounts (column ``user_id``) and keep them out from now on.

    Returns ``table_name, rows_removed, rows_after``. A processed post goes with its raw or archived post; one that has
    neither goes if its screen name is that of a removed row, since nobody can tell whose it is. The four tables, the three
    summaries and the list of erased accounts, which the ingest obeys, change at the same moment.
    """
    tables = (RAW.table, ARCHIVE, PROCESSED.table, ANALYTICS.table)
    for name in tables:
        store.in_batches(name)
    store.create_if_absent(ERASED, ERASED_SCHEMA)
    wanted = accounts.select("user_id").where(F.col("user_id").isNotNull()).distinct().checkpoint()
    wanted = sized(wanted, wanted.count())
    stored = {name: store.read_batches(name) for name in tables}
    gone = {name: stored[name].join(wanted, "user_id", "left_semi") for name in tables if name != PROCESSED.table}
    posts = gone[RAW.table].select(RAW.post_id).union(gone[ARCHIVE].select(RAW.post_id)).distinct().checkpoint()
    names = [gone[RAW.table].select("user_name"), gone[ARCHIVE].select("user_name"), gone[ANALYTICS.table].select("username")]
    names = reduce(DataFrame.union, names).where("user_name is not null").distinct().checkpoint()

    key = PROCESSED.post_id
    as_key = lambda df: df.select(F.col(RAW.post_id).alias(key))
    by_name = stored[PROCESSED.table].join(sized(names.select(F.col("user_name").alias("user")), names.count()), "user", "left_semi")
    known = as_key(stored[RAW.table]).union(as_key(stored[ARCHIVE]))
    ids = as_key(posts).union(by_name.select(key).join(known, key, "left_anti")).distinct().checkpoint()
    gone[PROCESSED.table] = stored[PROCESSED.table].join(ids, key, "left_semi")
    kept = {name: stored[name].join(wanted, "user_id", "left_anti") for name in tables if name != PROCESSED.table}
    kept[PROCESSED.table] = stored[PROCESSED.table].join(ids, key, "left_anti")

    removed = {name: {r[0]: r[1] for r in gone[name].groupBy(BATCH_COLUMN).count().collect()} for name in tables}
    changes = {name: (kept[name].where(F.col(BATCH_COLUMN).isin(list(found))).select(*stored[name].columns), list(found)) for name, found in removed.items() if found}
    listed = [store.read(ERASED), *[df.select(F.lit(kind), df.columns[0]) for kind, df in (("user_id", wanted), ("screen_name", names), ("post_id", posts))]]
    reports = summaries({name: stored_columns(kept[name], name) for name in BASE_TABLES}) if changes else {}
    store.rewrite_batches(changes, reports | {ERASED: reduce(DataFrame.union, listed).distinct()})
    rows = [(name, sum(removed[name].values()), store.read(name).count()) for name in tables]
    return store.spark.createDataFrame(rows, "table_name string, rows_removed bigint, rows_after bigint")


def compact_tables(store: ParquetStore, names: tuple[str, ...] = BASE_TABLES) -> DataFrame:
    """Merge the small files of each table; returns ``table_name, rows, files_before, files_after``."""
    rows = []
    for name in names:
        before, after = store.compact(name)
        rows.append((name, store.read(name).count(), before, after))
    return store.spark.createDataFrame(rows, "table_name string, rows bigint, files_before bigint, files_after bigint")
