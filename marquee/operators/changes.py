"""The catalogue change feed: winning changes, merge into raw, version history, lateness.

Delivery is at least once, so a change may arrive several times as identical
rows, and out of order.  The winning change of a title is the one with the
greatest ``changed_at``, ties broken by the greatest ``change_id``; arrival
order never matters.  Taking the maximum of a struct ordered that way is
insensitive to repeats, so no separate de-duplication shuffle is needed, and
the maximum is combined map-side, so a title receiving a large share of all
changes is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.schema import RAW_COLUMNS, VALUE_COLUMNS

UPSERT = "upsert"
DELETE = "delete"


def winning_changes(updates: DataFrame) -> DataFrame:
    """Per show_id, the winning change: op, values, change_id and changed_at."""
    best = F.max(
        F.struct(
            F.col("changed_at"),
            F.col("change_id"),
            F.col("op"),
            *[F.col(c) for c in VALUE_COLUMNS],
        )
    ).alias("w")
    return updates.groupBy("show_id").agg(best).select(
        "show_id",
        F.col("w.op").alias("op"),
        *[F.col(f"w.{c}").alias(c) for c in VALUE_COLUMNS],
        F.col("w.change_id").alias("last_change_id"),
        F.col("w.changed_at").cast("timestamp").alias("updated_at"),
    )


def snapshot_from_changes(updates: DataFrame) -> DataFrame:
    """The current catalogue the feed describes: one row per title whose winner is an upsert."""
    return winning_changes(updates).filter(F.col("op") == UPSERT).select(
        *RAW_COLUMNS, "last_change_id", "updated_at"
    )


def merge_updates_into_raw(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the feed into the raw table: changed titles replaced, deleted ones removed.

    The base is the distinct raw rows with a show_id.  A title without a
    change keeps all its distinct rows (``last_change_id`` NULL); a winning
    upsert replaces them with one row of its values; a winning delete removes
    them; changed titles absent from the base are added.
    """
    base = raw.select(*RAW_COLUMNS).filter(F.col("show_id").isNotNull())
    winners = winning_changes(updates)
    unchanged = base.join(winners.select("show_id"), "show_id", "left_anti").distinct()
    kept = unchanged.withColumn("last_change_id", F.lit(None).cast("bigint"))
    upserts = winners.filter(F.col("op") == UPSERT).select(*RAW_COLUMNS, "last_change_id")
    return kept.select(*RAW_COLUMNS, "last_change_id").unionByName(upserts)


def distinct_changes(updates: DataFrame) -> DataFrame:
    """Each change once (repeats of a change_id are identical rows)."""
    return updates.dropDuplicates(["change_id"])


def title_history(updates: DataFrame, bucket: str = "hour") -> DataFrame:
    """Every upserted version of each title with its validity interval.

    ``valid_to`` is the ``changed_at`` of the title's next change in
    (changed_at, change_id) order.  To keep a title with a huge share of the
    feed from landing in one window partition, the next change is found in two
    levels: within (show_id, time bucket), and for the last change of a bucket,
    the first change of the title's next non-empty bucket, found from a small
    per-bucket table.
    """
    changes = (
        distinct_changes(updates)
        .withColumn("changed_at", F.col("changed_at").cast("timestamp"))
        .withColumn("_bucket", F.date_trunc(bucket, "changed_at"))
    )
    order = [F.col("changed_at"), F.col("change_id")]
    within = Window.partitionBy("show_id", "_bucket").orderBy(*order)
    changes = changes.withColumn("_next_in_bucket", F.lead("changed_at").over(within))
    firsts = changes.groupBy("show_id", "_bucket").agg(F.min(F.struct(*order)).alias("_first"))
    across = Window.partitionBy("show_id").orderBy("_bucket")
    firsts = firsts.withColumn("_next_bucket_start", F.lead(F.col("_first.changed_at")).over(across)).select(
        "show_id", "_bucket", "_next_bucket_start"
    )
    versions = (
        changes.join(firsts, ["show_id", "_bucket"])
        .withColumn("valid_to", F.coalesce(F.col("_next_in_bucket"), F.col("_next_bucket_start")))
        .filter(F.col("op") == UPSERT)
    )
    return versions.select(
        "change_id",
        "show_id",
        *VALUE_COLUMNS,
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def field_changes(raw: DataFrame, updates: DataFrame, bucket: str = "hour") -> DataFrame:
    """One row for each value that an upsert changed: the column, the old and the new value.

    An upsert is compared with the title's change before it, in (changed_at,
    change_id) order, or for its first change with its row of the raw table.
    After a delete, for a new title and for one whose raw rows conflict there
    is nothing to compare with.  As in ``title_history``, the change before is
    looked for within a time bucket first, then in a table of buckets.
    """
    order = F.struct("changed_at", "change_id")
    changes = distinct_changes(updates).select(
        "change_id", "show_id", F.col("changed_at").cast("timestamp").alias("changed_at"),
        F.struct("op", *VALUE_COLUMNS).alias("now"), F.date_trunc(bucket, F.col("changed_at").cast("timestamp")).alias("_bucket"),
    )
    known = (
        raw.select(*RAW_COLUMNS)
        .distinct()
        .groupBy("show_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.any_value(F.struct(F.lit(UPSERT).alias("op"), *VALUE_COLUMNS)).alias("loaded"))
        .filter(F.col("versions") == 1)
        .select("show_id", "loaded")
    )
    across = Window.partitionBy("show_id").orderBy("_bucket")
    earlier = (
        changes.groupBy("show_id", "_bucket")
        .agg(F.max_by("now", order).alias("last"))
        .withColumn("_earlier", F.lag("last").over(across))
        .join(known, "show_id", "left")
        .select("show_id", "_bucket", F.coalesce("_earlier", "loaded").alias("_earlier"))
    )
    within = Window.partitionBy("show_id", "_bucket").orderBy("changed_at", "change_id")
    values = F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.col("was")[c].cast("string").alias("old_value"), F.col("now")[c].cast("string").alias("new_value"))
        for c in VALUE_COLUMNS
    ))
    edits = F.filter(values, lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    return (
        changes.withColumn("_within", F.lag("now").over(within))
        .join(earlier, ["show_id", "_bucket"])
        .withColumn("was", F.coalesce("_within", "_earlier"))
        .filter((F.col("now.op") == UPSERT) & (F.col("was.op") == UPSERT))
        .select("change_id", "show_id", "changed_at", F.inline(edits))
    )


def update_lateness(updates: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Per UTC day of arrival: changes, late changes, and the largest lateness in seconds."""
    c = distinct_changes(updates)
    received = F.unix_micros(F.col("received_at").cast("timestamp"))
    changed = F.unix_micros(F.col("changed_at").cast("timestamp"))
    lateness = (received - changed) / F.lit(1_000_000.0)
    return (
        c.select(F.to_date(F.col("received_at").cast("timestamp")).alias("day"), lateness.alias("lateness"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.count_if(F.col("lateness") > late_after_s).alias("late_changes"),
            F.max("lateness").alias("max_lateness_seconds"),
        )
    )


def count_keys(keys: DataFrame) -> DataFrame:
    """Distinct changes and distinct titles per ``window_start`` and op."""
    return keys.groupBy("window_start", "op").agg(
        F.count_distinct("change_id").alias("changes"),
        F.count_distinct("show_id").alias("titles"),
    )


def hourly_change_counts(updates: DataFrame) -> DataFrame:
    """Batch form: per hour of change time and op, distinct changes and titles."""
    return count_keys(updates.withColumn("window_start", F.date_trunc("hour", F.col("changed_at").cast("timestamp"))))


def monthly_balance(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Titles at the start and end of each month of the feed, and how many came, went or were edited.

    A title is listed when its latest change is an upsert or, before its first
    change, when the raw table has it.  Each title is reduced to its last
    change of a month first; the running total then has one row a month.
    """
    month = F.trunc(F.col("changed_at").cast("timestamp").cast("date"), "month").alias("month")
    known = raw.select("show_id").filter(F.col("show_id").isNotNull()).distinct()
    latest = F.max(F.struct("changed_at", "change_id", (F.col("op") == UPSERT).alias("listed")))
    ends = updates.groupBy("show_id", month).agg(latest.alias("last")).select("show_id", "month", "last.listed")
    before = F.lag("listed").over(Window.partitionBy("show_id").orderBy("month"))
    moves = (
        ends.join(known.withColumn("known", F.lit(True)), "show_id", "left")
        .withColumn("before", F.coalesce(before, "known", F.lit(False)))
        .groupBy("month")
        .agg(
            F.count_if(~F.col("before") & F.col("listed")).alias("added"),
            F.count_if(F.col("before") & ~F.col("listed")).alias("withdrawn"),
            F.count_if(F.col("before") & F.col("listed")).alias("edited"),
        )
    )
    span = updates.select(month).agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    gain = F.col("added") - F.col("withdrawn")
    closing = known.agg(F.count(F.lit(1))).scalar() + F.sum(gain).over(Window.orderBy("month"))
    return (
        months.join(moves, "month", "left")
        .fillna(0, ["added", "withdrawn", "edited"])
        .withColumn("closing", closing)
        .select("month", (F.col("closing") - gain).alias("opening"), "added", "withdrawn", "edited", "closing")
    )
