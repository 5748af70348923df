"""Requested tariff changes against what the billing client reported about them.

The client answers a request with one row per attempt: exit code 0 when the
change was applied, and for a relink the id that the new link was given.  An
answer belongs to a request when run instant, link and target tariff agree;
other programs use the client too, so many answers belong to none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUEST = ["tariff_link_id", "tariff_id"]
# What the client's exit codes mean; any other code is a plain failure.
TIMED_OUT, NOT_STARTED = 44, 55


def requested_changes(links: DataFrame) -> DataFrame:
    """Fixed changes and relinks of a run, from its one record per link; a relink needs a period."""
    wanted = (F.col("kind") == "fixed") | ((F.col("kind") == "flexible") & F.col("discount_period_id").isNotNull())
    return links.filter(wanted).select(
        "kind", "user_id", "account_id", "discount_period_id", "tariff_link_id", F.col("tariff_current").alias("tariff_id"),
        F.col("rank_key.first_payment_id").alias("first_payment_id"), F.col("rank_key.cost").alias("cost"),
    )


def answers(results: DataFrame, as_of: int) -> DataFrame:
    """The client's answers to the run at ``as_of``."""
    return results.filter(F.col("run_at") == F.timestamp_seconds(F.lit(as_of)))


def unapplied_requests(requests: DataFrame, results: DataFrame, as_of: int) -> DataFrame:
    """Requests that no attempt applied, with the number of attempts and what became of the last."""
    attempts = answers(results, as_of).groupBy(*REQUEST).agg(
        F.count("*").alias("attempts"),
        F.bool_or(F.coalesce(F.col("exit_code") == 0, F.lit(False))).alias("applied"),
        F.max(F.struct("result_id", "exit_code"))["exit_code"].alias("code"),
    )
    code = F.col("code")
    reason = (
        F.when(code.isNull(), F.lit("no_answer"))
        .when(code == TIMED_OUT, F.lit("timeout"))
        .when(code == NOT_STARTED, F.lit("not_started"))
        .otherwise(F.lit("failed"))
    )
    open_requests = requests.join(attempts, REQUEST, "left").filter(~F.coalesce("applied", F.lit(False)))
    return open_requests.select(*requests.columns, F.coalesce("attempts", F.lit(0).cast("bigint")).alias("attempts"), reason.alias("reason"))


def merge_confirmed_changes(links: DataFrame, requests: DataFrame, results: DataFrame, as_of: int) -> DataFrame:
    """Next snapshot of the tariff links, with the changes that the client confirmed and no others.

    A fixed change gives the link its target and period.  A relink marks the
    old link deleted and adds the new one under the id it was given.  The
    first confirmation of a request counts.
    """
    confirmed = requests.join(answers(results, as_of).filter("exit_code = 0"), REQUEST).filter((F.col("kind") == "fixed") | F.col("new_link_id").isNotNull())
    change = F.struct("kind", "account_id", "tariff_id", "discount_period_id", "new_link_id")
    changes = confirmed.groupBy(F.col("tariff_link_id").alias("id")).agg(F.min_by(change, "result_id").alias("new"))

    def link(**values: F.Column) -> F.Column:
        return F.struct(*[values.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in links.schema.fields])

    target, period = F.col("new.tariff_id"), F.col("new.discount_period_id")
    relinked = link(id=F.col("new.new_link_id"), account_id=F.col("new.account_id"), tariff_id=target, next_tariff_id=target, discount_period_id=period, is_deleted=F.lit(0))
    rows = (
        F.when(F.col("new.kind") == "fixed", F.array(link(tariff_id=target, discount_period_id=period)))
        .when(F.col("new.kind") == "flexible", F.array(link(is_deleted=F.lit(1)), relinked))
        .otherwise(F.array(link()))
    )
    return links.join(changes, "id", "left").select(F.explode(rows).alias("link")).select("link.*")
