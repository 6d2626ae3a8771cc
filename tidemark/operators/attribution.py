"""Credit for orders, shared among all campaigns on the visitors' way to them.

A visitor's visits are cut after every order into paths, and a path is the
sequence of its visits' campaigns. Steps between campaigns form a Markov
chain from the start of a path to its end, an order or none. A campaign's
removal effect is the share of orders that would be lost if every step into
it ended without an order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.traffic import VISITOR, visit_outcomes
from tidemark.session import materialize

#: Length of the stretches that a visitor's history is cut into, in seconds.
STRETCH_SECONDS = 30 * 86_400

#: Largest probability of still being on the way that counts as none.
NEGLIGIBLE = 1e-13


def campaign_visits(hits: DataFrame, stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """Visits that came through a campaign, each with what follows on the visitor's path.

    ``next_campaign`` is NULL for the path's last campaign, ``leads_to_order``
    tells whether an order comes right after it, and ``order_start`` is the
    start of the visit whose order ends the path, NULL if none does.

    Visitors' histories are cut into stretches of time; neighbours in other
    stretches are found among the stretches' ends, so the visits of one
    visitor may spread over many tasks.
    """
    stretch = ("visitor", "stretch")
    start = F.col("visit_start_time_gmt")
    visits = visit_outcomes(hits).where(F.col("campaign").isNotNull() | F.col("ordered")).select(
        F.struct(*VISITOR).alias("visitor"),
        F.floor(start / stretch_seconds).alias("stretch"),
        start.alias("start"),
        "campaign",
        "ordered",
    )
    # From the latest to the earliest, so that running values look ahead in time.
    backwards = Window.partitionBy(*stretch).orderBy(F.desc("start"))
    inside = visits.select(
        *stretch,
        "campaign",
        "ordered",
        F.lag(F.struct("campaign")).over(backwards).alias("next"),
        F.min(F.when(F.col("ordered"), F.col("start")))
        .over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("order_start"),
    )
    ends = visits.groupBy(*stretch).agg(
        F.min(F.struct("start", "campaign")).alias("first"),
        F.min(F.when(F.col("ordered"), F.col("start"))).alias("first_order"),
    )
    by_stretch = Window.partitionBy("visitor").orderBy(F.desc("stretch"))
    around = ends.select(
        *stretch,
        F.lag(F.struct("first.campaign")).over(by_stretch).alias("later_next"),
        F.min("first_order").over(by_stretch.rowsBetween(Window.unboundedPreceding, -1)).alias("later_order"),
    )
    following = F.when(~F.col("ordered"), F.coalesce("next", "later_next"))
    return inside.join(around, list(stretch)).where(F.col("campaign").isNotNull()).select(
        "visitor",
        "campaign",
        following["campaign"].alias("next_campaign"),
        # Without a next campaign, a visit that follows at all is one with an order.
        (F.col("ordered") | (following.isNotNull() & following["campaign"].isNull())).alias("leads_to_order"),
        F.coalesce("order_start", "later_order").alias("order_start"),
    )


def expected_visits(steps: DataFrame) -> DataFrame:
    """How often a walk from ``source`` comes to ``target``, its own start included.

    ``steps`` holds the probability ``p`` of each step. Every round doubles
    the number of steps that are accounted for, by multiplying sparse
    matrices as joins, until no walk is still on its way.
    """
    places = steps.select(F.col("source").alias("place")).union(steps.select("target")).distinct()
    known = places.select(F.lit(True).alias("is_sum"), F.col("place").alias("source"), F.col("place").alias("target"), F.lit(1.0).alias("p"))
    state = materialize(known.unionByName(steps.select(F.lit(False).alias("is_sum"), "source", "target", "p")))
    while True:
        power, total = state.where(~F.col("is_sum")), state.where("is_sum")
        left = power.groupBy("source").agg(F.sum("p").alias("p")).agg(F.max("p")).first()[0]
        if left is None or left < NEGLIGIBLE:
            return total.drop("is_sum")
        onward = power.select(F.col("source").alias("target"), F.col("target").alias("beyond"), F.col("p").alias("q"))
        further = state.join(onward, "target").select(
            "is_sum", "source", F.col("beyond").alias("target"), (F.col("p") * F.col("q")).alias("p")
        )
        state = materialize(total.unionByName(further).groupBy("is_sum", "source", "target").agg(F.sum("p").alias("p")))


def campaign_path_attribution(hits: DataFrame, stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """Paths, removal effect and share of all orders per campaign; see the module's description.

    As many steps lead into a campaign as out of it, so a path comes to it as
    often on average as the data show. Divided by how often a path that is
    there comes back, this gives the probability of reaching it at all, and
    the chain doesn't have to be solved again for every removed campaign.
    """
    visits = materialize(campaign_visits(hits, stretch_seconds))
    per_path = visits.groupBy("visitor", "order_start", "campaign").agg(F.count(F.lit(1)).alias("visits"))
    campaigns = per_path.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("paths"), F.count("order_start").alias("order_paths"), F.sum("visits").alias("visits")
    )
    steps = visits.groupBy("campaign", "next_campaign").agg(
        F.count(F.lit(1)).alias("steps"), F.count_if("leads_to_order").alias("order_steps")
    )
    leaving = steps.join(campaigns.select("campaign", "visits"), "campaign")
    chain = leaving.where(F.col("next_campaign").isNotNull()).select(
        F.col("campaign").alias("source"), F.col("next_campaign").alias("target"), (F.col("steps") / F.col("visits")).alias("p")
    )
    ordering = leaving.groupBy("campaign").agg((F.sum("order_steps") / F.max("visits")).alias("orders_next"))
    # Campaigns that no step links to another one are visited once, by themselves.
    alone = campaigns.select(F.col("campaign").alias("source"), F.col("campaign").alias("target"), F.lit(0.0).alias("p"))
    walks = expected_visits(chain.unionByName(alone).groupBy("source", "target").agg(F.sum("p").alias("p")))
    reach = walks.join(ordering.withColumnRenamed("campaign", "target"), "target").groupBy(F.col("source").alias("campaign")).agg(
        F.sum(F.col("p") * F.col("orders_next")).alias("reaches_order"),
        F.max(F.when(F.col("source") == F.col("target"), F.col("p"))).alias("returns"),
    )
    orders = visits.agg(F.count_if("leads_to_order")).first()[0]
    lost = F.coalesce(F.try_divide(F.col("visits") * F.col("reaches_order"), F.col("returns") * F.lit(float(orders))), F.lit(0.0))
    effects = materialize(campaigns.join(reach, "campaign").select("campaign", "paths", "order_paths", lost.alias("removal_effect")))
    all_effects = effects.agg(F.sum("removal_effect")).first()[0] or 0.0
    credit = F.coalesce(F.try_divide(F.col("removal_effect") * F.lit(float(orders)), F.lit(all_effects)), F.lit(0.0))
    return effects.withColumn("credit", credit)
