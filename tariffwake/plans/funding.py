"""Which restorations an account's money really covers, when each is paid for before the next is tested."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffwake.functions.money import COST, difference
from tariffwake.operators.candidates import RECORD_COLUMNS

PLAN_COLUMNS = ("tariff_link_id", "account_id", "kind", "user_id", "discount_period_id", "tariff_current", "turn", "money_left", "cost", "funded")


def funded_activation_plan(records: DataFrame) -> DataFrame:
    """One row per link of a cycle's ``records``, in the turn in which it is paid for, with all columns of its record.

    Internet links come first, then domains, then hosting, within these in the order
    of payments.  A refused link costs nothing and the next ones are still tried, but
    after a refused domain the account's hosting is refused too.  An account's links
    are gathered in one array: they are few, as each is a contract of its own.
    """
    lane = F.when(F.col("kind") == "domain", 1).when(F.col("kind") == "hosting", 2).otherwise(0)
    others = [c for c in RECORD_COLUMNS if c not in ("account_id", "tariff_link_id", "first_payment_id", "user_id", "cost")]
    first = F.min(F.struct("first_payment_id", "user_id", "cost", lane.alias("lane"), *others)).alias("first")
    links = records.groupBy("account_id", "tariff_link_id").agg(first)
    link = F.struct("first.lane", "first.first_payment_id", "tariff_link_id", "first.user_id", "first.cost", *[f"first.{c}" for c in others])
    accounts = links.groupBy("account_id").agg(F.sort_array(F.collect_list(link)).alias("links"))

    def decide(state: Column, link: Column) -> Column:
        left = state["left"]
        funded = (left >= link["cost"]) & ~((link["lane"] == 2) & state["no_hosting"])
        turn = F.struct(left.alias("money_left"), funded.alias("funded"))
        return F.struct(
            F.when(funded, difference(left, link["cost"])).otherwise(left).alias("left"),
            (state["no_hosting"] | ((link["lane"] == 1) & ~funded)).alias("no_hosting"),
            F.concat(state["turns"], F.array(turn)).alias("turns"),
        )

    start = F.struct(
        F.col("links")[0]["balance"].cast(COST).alias("left"),
        F.lit(False).alias("no_hosting"),
        F.array().cast("array<struct<money_left:decimal(38,10),funded:boolean>>").alias("turns"),
    )
    turns = accounts.select("account_id", "links", F.aggregate("links", start, decide)["turns"].alias("turns"))
    rows = turns.select("account_id", F.posexplode(F.arrays_zip("links", "turns")).alias("pos", "row"))
    return rows.select("account_id", (F.col("pos") + 1).alias("turn"), "row.links.*", "row.turns.*").drop("lane")
