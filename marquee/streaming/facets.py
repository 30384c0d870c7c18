"""Title counts per type, genre, rating, country and year, kept current from the change feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.plans.star_updates import count_buckets, dealt, read_updated_star, update_star
from marquee.sources.tables import read_table, table_exists, write_table

FACET_COUNTS = "facet_counts"


def facet_values(star: dict[str, DataFrame]) -> DataFrame:
    """Each title once for every facet and value on any of its rows in the star tables."""
    held = [
        star["fact"].select("show_id", F.explode(F.create_map(
            F.lit("type"), "type", F.lit("release_year"), F.col("release_year").cast("string"),
            F.lit("year_added"), F.year("date_added").cast("string"),
        )).alias("facet", "value")),
        star["ratings"].select("show_id", F.lit("rating"), "rating"),
        star["countries"].select("show_id", F.lit("country"), "country"),
        star["genres"].select("show_id", F.lit("genre"), "genre"),
    ]
    return reduce(DataFrame.union, held).filter(F.col("value").isNotNull()).distinct()


def start_facet_counts_stream(
    raw: DataFrame, changes: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the counts under ``root`` equal to a recount of ``raw`` with every change so far applied.

    A batch brings the star schema under ``root`` up to date and counts the
    buckets anew that it touched; each title lies in one bucket, so counts of
    buckets add up.  A batch replayed after a failure rewrites the same buckets
    with the same rows, and changes nothing.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = update_star(raw, batch, root)
        if not touched:
            return
        values = dealt(facet_values(read_updated_star(spark, root, touched)), count_buckets(spark, root))
        counts = values.groupBy("bucket", "facet", "value").agg(F.count(F.lit(1)).alias("titles"))
        if table_exists(spark, root, FACET_COUNTS):
            counts = counts.union(read_table(spark, root, FACET_COUNTS).filter(~F.col("bucket").isin(touched)))
        write_table(counts, root, FACET_COUNTS)

    writer = changes.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_facet_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current titles per facet and value, as the last batch left them."""
    return read_table(spark, root, FACET_COUNTS).groupBy("facet", "value").agg(F.sum("titles").alias("titles"))
