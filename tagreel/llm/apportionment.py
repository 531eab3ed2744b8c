"""Apportion a budget among weighted parties, as real-valued targets and as integer quotas (seats) per shard.

Each party is a DataFrame row with a unique ``party`` key. Parties are never collected to the driver.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    row_number,
    sequence,
    when,
)


def with_capped_targets(parties: DataFrame, budget: float) -> DataFrame:
    """Add a ``target`` column: each party's share of the budget, proportional to ``weight`` and limited to ``cap``.

    The excess from capped parties is redistributed among the others until none exceeds its cap. If all
    parties are capped, the remaining budget is left unallocated.
    """
    per_weight = 0.0
    while True:
        is_capped = col("cap") <= per_weight * col("weight")
        capped_total, uncapped_weight = parties.select(
            F.sum(when(is_capped, col("cap")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_total) / uncapped_weight <= per_weight
        ):
            return parties.withColumn(
                "target", least(col("cap").cast("double"), per_weight * col("weight"))
            )
        per_weight = (budget - capped_total) / uncapped_weight


def allocate_sainte_lague_quotas(
    parties: DataFrame, total_seats: int, shard_size: int
) -> DataFrame:
    """Allocate seats by highest quotient (``target / 1``, ``/ 3``, ``/ 5`` and so on) and split them into shards.

    Returns one row per ``shard`` and ``party`` with a positive ``quota``, plus the party's seat count in
    ``earlier`` shards. Ties are broken by ascending ``party``. The method is house-monotone (no party loses a
    seat as the total grows), so each shard is the difference of two cumulative allocations, and every prefix of
    shards is as proportional as integer quotas allow. The cumulative allocations are computed independently:
    a lower bound fixes most seats, so only a few candidates per party need ranking.
    """
    parties = parties.filter(col("target") > 0).select("party", "target")
    total_target, n_parties = parties.select(F.sum("target"), count("*")).first()
    cum_seats = least((col("shard") + 1) * shard_size, lit(total_seats))

    def round_share(n_seats: Column) -> Column:
        """Round each party's proportional share. The shares sum to ``n_seats`` within half a seat per party."""
        return floor(
            greatest(n_seats, lit(0)) * col("target") / lit(total_target) + 0.5
        )

    shard_ids = sequence(
        lit(0), lit(max(math.ceil(total_seats / shard_size), 1) - 1).cast("bigint")
    )
    shard_window = Window.partitionBy("shard")
    candidates = (
        parties.withColumn("shard", explode(shard_ids))
        .withColumn("certain", round_share(cum_seats - n_parties / 2 - 1))
        .withColumn("contested", cum_seats - F.sum("certain").over(shard_window))
        .withColumn(
            "seat",
            explode(
                sequence(
                    col("certain") + 1, round_share(cum_seats + n_parties / 2 + 1) + 1
                )
            ),
        )
    )
    rank_window = shard_window.orderBy(
        desc(col("target") / (2 * col("seat") - 1)), "party"
    )
    candidates = candidates.withColumn(
        "wins", row_number().over(rank_window) <= col("contested")
    )
    cumulative = candidates.groupBy("shard", "party").agg(
        (F.max("certain") + count_if("wins")).alias("seats")
    )
    prev_seats = lag("seats", default=0).over(
        Window.partitionBy("party").orderBy("shard")
    )
    quotas = cumulative.select(
        "shard",
        "party",
        (col("seats") - prev_seats).alias("quota"),
        prev_seats.alias("earlier"),
    )
    return quotas.filter(col("quota") > 0)
