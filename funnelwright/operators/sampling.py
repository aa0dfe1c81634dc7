"""Deterministic stratified sampling of therapists, with an exact sample size per channel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, row_number, shiftright, xxhash64

from funnelwright.operators.joins import join_null_safe
from funnelwright.operators.skew import HotKeys, lookup

HASH_RANGE_BITS = 12


def sample_therapists_by_channel(
    therapists: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Sample one in ``one_in`` therapists per channel, rounded up, and add their sampling ``weight``.

    The therapists with the lowest seeded id hashes are selected. To avoid sorting a whole channel, hashes
    are bucketed into ranges; the row counts determine each range's quota, and therapists are ranked only
    within their range.
    """
    id_hash = xxhash64(lit(seed), "therapist_id")
    hashed = therapists.select(
        "therapist_id",
        "channel",
        id_hash.alias("ticket"),
        shiftright(id_hash, 64 - HASH_RANGE_BITS).alias("range"),
    )
    channel_window = Window.partitionBy("channel")
    population = F.sum("count").over(channel_window)
    quota = ceil(population / one_in)
    preceding_count = F.sum("count").over(channel_window.orderBy("range")) - col(
        "count"
    )
    selected_ranges = (
        hashed.groupBy("channel", "range")
        .count()
        .select(
            "channel",
            "range",
            (quota - preceding_count).alias("places"),
            (population / quota).alias("weight"),
        )
        .filter("places > 0")
    )
    rank = row_number().over(
        Window.partitionBy("channel", "range").orderBy("ticket", "therapist_id")
    )
    return (
        join_null_safe(hashed, selected_ranges, ["channel", "range"])
        .withColumn("rank", rank)
        .filter("rank <= places")
        .select("therapist_id", "channel", "weight")
    )


def filter_to_sample(sample: DataFrame, df: DataFrame) -> DataFrame:
    """Filter any DataFrame with a ``therapist_id`` column to the sampled therapists."""
    filtered = lookup(
        df, sample.select("therapist_id"), HotKeys.find(df, "therapist_id"), "left_semi"
    )
    return filtered.select(*df.columns)
