"""Movie catalog state and history, built from an initial export and an out-of-order CDC feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.model import BOOLEAN, INT, LONG, STRING, TIMESTAMP, Table, columns
from reeltally.operators.asof import asof_join
from reeltally.operators.joins import lookup_join, salted_lookup_join, union_by_name
from reeltally.operators.ordered import ordered_scan, slice_in_order
from reeltally.operators.ranking import last_per_key
from reeltally.operators.rows import drop_null_rows
from reeltally.plans.layers import movie_catalog
from reeltally.storage.warehouse import Snapshot, Transaction


def _latest(states: DataFrame) -> DataFrame:
    return last_per_key(states, ["movie_id"], ["changed_at", "change_id"])


# Deleted movies are kept as tombstones so that a late-arriving older change can't restore them.
MOVIE_STATES = Table(
    "bronze/movie_states",
    columns(
        movie_id=LONG,
        title=STRING,
        genres=STRING,
        is_delete=BOOLEAN,
        changed_at=TIMESTAMP,
        change_id=LONG,
    ),
).keyed("movie_id", combine=_latest)
MOVIE_HISTORY = Table(
    "silver/movie_history",
    columns(
        movie_id=LONG,
        version_no=INT,
        title=STRING,
        genres=STRING,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
    ),
)


def build_initial_states(movies: DataFrame) -> DataFrame:
    """Convert an export to changes with a null timestamp and id, so real changes supersede them."""
    states = movie_catalog(drop_null_rows(movies, "movie_id")).withColumns(
        {"is_delete": F.lit(False), "changed_at": F.lit(None), "change_id": F.lit(None)}
    )
    return MOVIE_STATES.conform(states)


def store_catalog(transaction: Transaction, movies: DataFrame) -> None:
    """Overwrite the stored catalog with a full export."""
    transaction.overwrite(MOVIE_STATES, build_initial_states(movies))


def merge_changes(transaction: Transaction, changes: DataFrame) -> None:
    """Upsert each movie's latest change. Idempotent and independent of arrival order."""
    transaction.add(
        MOVIE_STATES, _latest(MOVIE_STATES.conform(drop_null_rows(changes, "movie_id")))
    )


def read_current_catalog(snapshot: Snapshot) -> DataFrame:
    """Return all non-deleted movies, each with the id of its latest change."""
    return (
        snapshot.read(MOVIE_STATES)
        .filter(~F.col("is_delete"))
        .select(
            "movie_id", "title", "genres", F.col("change_id").alias("last_change_id")
        )
    )


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Keep the last change to arrive (highest `change_id`) for each movie and timestamp."""
    valid_changes = drop_null_rows(changes, "movie_id")
    return last_per_key(valid_changes, ["movie_id", "changed_at"], ["change_id"])


def build_catalog_history(movies: DataFrame, changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per period a movie exists with unchanged attributes."""
    keys, order_by = ["movie_id"], ["valid_from"]
    events = union_by_name(
        build_initial_states(movies), deduplicate_changes(changes)
    ).select(
        "movie_id",
        F.col("changed_at").alias("valid_from"),
        _catalog_attributes().alias("listing"),
    )
    attributes = F.col("listing")
    with_previous = ordered_scan(
        slice_in_order(events, keys + order_by),
        keys,
        order_by,
        previous={"before": attributes},
    )
    periods = ordered_scan(
        with_previous.filter(~attributes.eqNullSafe(F.col("before"))),
        keys,
        order_by,
        following={"valid_to": F.col("valid_from")},
        running={"version_no": attributes.isNotNull().cast("int")},
    )
    return MOVIE_HISTORY.conform(
        periods.filter(attributes.isNotNull()).select("*", "listing.*")
    )


def enrich_as_of(
    df: DataFrame, catalog: DataFrame, changes: DataFrame, as_of: Column
) -> DataFrame:
    """Add the title, genres and `change_id` in effect for each row's movie at time `as_of`.

    Rows with a null timestamp, or that predate their movie's first change, fall back to `catalog`.
    """
    versions = deduplicate_changes(changes).select(
        "movie_id",
        F.unix_micros("changed_at").alias("since"),
        "change_id",
        _catalog_attributes().alias("changed"),
    )
    initial_catalog = catalog.select(
        "movie_id", F.struct("title", "genres").alias("starting")
    )
    joined = asof_join(df, versions, "movie_id", F.unix_micros(as_of), "since")
    attributes = F.when(F.col("change_id").isNull(), F.col("starting")).otherwise(
        F.col("changed")
    )
    return salted_lookup_join(joined, initial_catalog, "movie_id", census=df).select(
        *df.columns,
        attributes["title"].alias("title"),
        attributes["genres"].alias("genres"),
        "change_id",
    )


def with_arrival_time(changes: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add `arrived_at`: each change's earliest time in `arrivals`, or null if it has none."""
    first_arrivals = arrivals.groupBy("change_id").agg(
        F.min("arrived_at").alias("arrived_at")
    )
    return lookup_join(changes, first_arrivals, "change_id")


def usable_from() -> Column:
    """Return the later of `arrived_at` and `changed_at`, ignoring a null arrival time."""
    return F.greatest("arrived_at", "changed_at")


def enrich_as_known(
    df: DataFrame, states: DataFrame, recent_changes: DataFrame, as_of: Column
) -> DataFrame:
    """Add the title, genres and `change_id` known for each row's movie at time `as_of`.

    Uses the latest version among the movie's row in `states` and the `recent_changes` that had
    both arrived and taken effect by then. Only the recent changes are indexed by time.
    """
    version = F.struct(
        "changed_at", "change_id", _catalog_attributes().alias("listing")
    )
    recent_versions = (
        drop_null_rows(recent_changes, "movie_id")
        .groupBy("movie_id", F.unix_micros(usable_from()).alias("since"))
        .agg(F.max(version).alias("version"))
    )
    sliced = slice_in_order(recent_versions, ["movie_id", "since"])
    timeline = ordered_scan(
        sliced, ["movie_id"], ["since"], highest={"recent": F.col("version")}
    )
    timeline = timeline.select("movie_id", "since", "recent")
    joined = asof_join(df, timeline, "movie_id", F.unix_micros(as_of), "since")
    base_versions = states.select("movie_id", version.alias("settled"))
    return (
        salted_lookup_join(joined, base_versions, "movie_id", census=df)
        .withColumn("newest", F.greatest("settled", "recent"))
        .select(*df.columns, "newest.listing.*", "newest.change_id")
    )


def _catalog_attributes() -> Column:
    """Return a change's title and genres as a struct, or null for a delete."""
    return F.when(~F.col("is_delete"), F.struct("title", "genres"))
