"""Ranking of places by the flow between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir

DAMPING = 0.85
STEPS = 4  # between two checkpoints


def flow_ranks(flows: DataFrame, origin: str, destination: str, weight: str, damping: float = DAMPING, tolerance: float = 1e-8) -> DataFrame:
    """Score of every place: where travellers end up if they keep following the flow.

    ``flows`` has one row for each directed pair of places and no nulls.  A
    place has ``1 - damping`` of an even share, and ``damping`` times what it
    receives; it passes its whole score on in proportion to ``weight``, or
    evenly to all places if nothing leaves it.  Returns ``place``,
    ``weight_out``, ``weight_in`` and ``score``; scores add up to 1 and are
    within ``tolerance`` (relative) of the exact solution.

    What is spread evenly raises all scores by one factor, so it is left out of
    the steps and made up for by dividing by the sum.  Scores then end at 1 or
    more, and all later steps together change them by at most
    ``damping / (1 - damping)`` times the last step's change.  They start with
    the sum they keep if something leaves every place, which saves most steps.
    """
    shared_dir(flows.sparkSession)
    amount = F.col(weight)
    share = amount.cast("double") / F.sum(amount).over(Window.partitionBy(origin))
    edges = flows.where(amount > 0).select(F.col(origin).alias("place"), F.col(destination).alias("next"), (share * F.lit(damping)).alias("share")).checkpoint()
    ends = lambda place, out, back: flows.select(F.col(place).alias("place"), out.alias("weight_out"), back.alias("weight_in"))
    none = F.lit(0).cast("long")
    places = ends(origin, amount, none).unionByName(ends(destination, none, amount)).groupBy("place").agg(F.sum("weight_out").alias("weight_out"), F.sum("weight_in").alias("weight_in")).checkpoint()
    scores, rest = places.select("place", F.lit(1 / (1 - damping)).alias("score")), 1.0 + tolerance
    while rest > tolerance:
        for _ in range(STEPS):
            passed = edges.join(scores, "place").select(F.col("next").alias("place"), (F.col("share") * F.col("score")).alias("part"), F.lit(0.0).alias("before"))
            kept = scores.select("place", F.lit(1.0).alias("part"), F.col("score").alias("before"))
            scores = kept.unionByName(passed).groupBy("place").agg(F.sum("part").alias("score"), F.sum("before").alias("before"))
        scores = scores.checkpoint()
        change, total = scores.agg(F.sum(F.abs(F.col("score") - F.col("before"))), F.sum("score")).first()
        rest = (change or 0.0) * damping / (1 - damping)
    return places.join(scores, "place").select("place", "weight_out", "weight_in", (F.col("score") / F.lit(total)).alias("score"))
