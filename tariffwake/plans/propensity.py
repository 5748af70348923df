"""Reactivation propensity: which blocked subscribers will pay their way back soon.

A blocked subscriber is an account with a live link on a blocked tariff of
any lane.  Over a horizon, the account *pays enough* when it makes at least
one positive payment in the horizon and its available balance (balance plus
credit) at the horizon's end is not negative, the least any lane asks before
it restores a tariff.  Tariff prices are not read, so the label does not test
a particular price.

Balances are a snapshot at the run instant ``as_of`` and payments are
already credited to them, so the available balance at an earlier instant
``c`` is the snapshot less what was paid from ``c`` on.  Training takes the
cut-off ``as_of - horizon`` and the accounts that were blocked then, those
restored since included: features from what happened before it, the label
from the horizon that follows.  Scoring uses the same features at ``as_of``
for the horizon ahead, which is what reminders are sent for.  Both look back
equally far: ``PAYMENT_DAYS`` for payments, ``HISTORY_DAYS`` for tariffs.

Whether an account was blocked then follows from its tariff history if it
changed tariffs since, and else from its links of today.

Both cut-offs come out of one pass over each table: the payments are reduced
to one row per payment, then to one row per account with conditional sums
for each cut-off (partial aggregation keeps a hot account to one row per
map task), and the history is reduced the same way.  All joins are on the
account id, and the joined result is checkpointed once, since fitting and
scoring read it several times.  The model is a Spark ML logistic regression
over standardised features; fitting runs as distributed passes over the
training rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffwake.operators.queue import live
from tariffwake.policy import Policy
from tariffwake.sources.tables import BillingTables
from tariffwake.sources.workspace import settle

DAY = 86400
PAYMENT_DAYS, HISTORY_DAYS = 30, 365

# Feature columns, in the order the model sees them.
FEATURES = (
    "available_at_cutoff",
    "in_debt",
    "payments_before",
    "paid_before",
    "refunds_before",
    "largest_payment",
    "has_paid",
    "log_days_since_payment",
    "payments_last_week",
    "paid_last_week",
    "tariff_changes",
    "distinct_tariffs",
    "log_days_since_change",
    "blocked_links",
    "internet",
    "domain",
    "hosting",
    "vat_rate",
)

SCORE_COLUMNS = (
    "account_id",
    "blocked_links",
    "internet",
    "domain",
    "hosting",
    "available_balance",
    "payments_before",
    "score",
    "likely",
)


@dataclass(frozen=True)
class PropensityFrames:
    """Training rows (features at ``as_of - horizon`` with a label) and scoring rows (features at ``as_of``)."""

    training: DataFrame
    scoring: DataFrame


def blocked_accounts(tables: BillingTables) -> DataFrame:
    """One row per account with a live blocked link: link count and lanes."""
    policy: Policy = tables.policy
    tariff = F.col("tariff_id")
    return (
        live(tables["account_tariff_link"])
        .filter(tariff.isin(*policy.blocked_tariffs) & F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count("*").alias("blocked_links"),
            F.bool_or(tariff.isin(*policy.internet_blocked)).alias("internet"),
            F.bool_or(tariff == policy.domain_blocked).alias("domain"),
            F.bool_or(tariff == policy.hosting_blocked).alias("hosting"),
        )
    )


def one_per_payment(payments: DataFrame) -> DataFrame:
    """Copies of a payment (same account and id) count once; rows without an account or time drop."""
    return (
        payments.filter(F.col("account_id").isNotNull() & F.col("paid_at").isNotNull() & F.col("amount").isNotNull())
        .groupBy("account_id", "id")
        .agg(F.max("amount").cast("double").alias("amount"), F.min(F.unix_seconds("paid_at")).alias("paid"))
    )


def _payment_aggs(paid: Column, amount: Column, cutoff: int, as_of: int, tag: str) -> list[Column]:
    before = (paid < F.lit(cutoff)) & (paid >= F.lit(cutoff - PAYMENT_DAYS * DAY))
    since = (paid >= F.lit(cutoff)) & (paid < F.lit(as_of))
    last_week = before & (paid >= F.lit(cutoff - 7 * DAY))
    return [
        F.count(F.when(before, 1)).alias(f"payments_before_{tag}"),
        F.coalesce(F.sum(F.when(before, amount)), F.lit(0.0)).alias(f"paid_before_{tag}"),
        F.count(F.when(before & (amount < 0), 1)).alias(f"refunds_before_{tag}"),
        F.max(F.when(before, amount)).alias(f"largest_payment_{tag}"),
        F.max(F.when(before, paid)).alias(f"last_paid_{tag}"),
        F.count(F.when(last_week, 1)).alias(f"payments_last_week_{tag}"),
        F.coalesce(F.sum(F.when(last_week, amount)), F.lit(0.0)).alias(f"paid_last_week_{tag}"),
        F.coalesce(F.sum(F.when(since, amount)), F.lit(0.0)).alias(f"paid_since_{tag}"),
        F.count(F.when(since & (amount > 0), 1)).alias(f"positive_since_{tag}"),
    ]


def _history_aggs(changed: Column, cutoff: int, tag: str) -> list[Column]:
    """Per (account, tariff): changes before the cut-off and the last of them."""
    before = (changed < F.lit(cutoff)) & (changed >= F.lit(cutoff - HISTORY_DAYS * DAY))
    return [
        F.count(F.when(before, 1)).alias(f"n_{tag}"),
        F.max(F.when(before, changed)).alias(f"last_{tag}"),
    ]


def _account_history(tag: str) -> list[Column]:
    n = F.col(f"n_{tag}")
    return [
        F.sum(n).alias(f"tariff_changes_{tag}"),
        F.count(F.when((n > 0) & F.col("tariff_id").isNotNull(), 1)).alias(f"distinct_tariffs_{tag}"),
        F.max(f"last_{tag}").alias(f"last_change_{tag}"),
    ]


def _log_days(cutoff: int, last: Column) -> Column:
    return F.coalesce(F.log1p(F.greatest(F.lit(cutoff) - last, F.lit(0)) / F.lit(float(DAY))), F.lit(0.0))


def _blocked_then(policy: Policy) -> dict[str, Column]:
    """Blocked links and lanes at the training cut-off."""
    last, moved = F.col("last_before.tariff_id"), F.col("moved_since") > 0
    then = {
        "blocked_links": last.isin(*policy.blocked_tariffs).cast("bigint"),
        "internet": last.isin(*policy.internet_blocked),
        "domain": last == policy.domain_blocked,
        "hosting": last == policy.hosting_blocked,
    }
    return {name: F.when(moved, value).otherwise(F.col(name)) for name, value in then.items()}


def _features_at(df: DataFrame, cutoff: int, tag: str) -> list[Column]:
    def c(name: str) -> Column:
        return F.col(f"{name}_{tag}")

    available = F.col("available_now") - c("paid_since")
    return [
        available.alias("available_at_cutoff"),
        (available < 0).cast("double").alias("in_debt"),
        c("payments_before").cast("double").alias("payments_before"),
        c("paid_before").alias("paid_before"),
        c("refunds_before").cast("double").alias("refunds_before"),
        F.coalesce(c("largest_payment"), F.lit(0.0)).alias("largest_payment"),
        c("last_paid").isNotNull().cast("double").alias("has_paid"),
        _log_days(cutoff, c("last_paid")).alias("log_days_since_payment"),
        c("payments_last_week").cast("double").alias("payments_last_week"),
        c("paid_last_week").alias("paid_last_week"),
        c("tariff_changes").cast("double").alias("tariff_changes"),
        c("distinct_tariffs").cast("double").alias("distinct_tariffs"),
        _log_days(cutoff, c("last_change")).alias("log_days_since_change"),
        F.col("blocked_links").cast("double").alias("blocked_links"),
        F.col("internet").cast("double").alias("internet"),
        F.col("domain").cast("double").alias("domain"),
        F.col("hosting").cast("double").alias("hosting"),
        F.coalesce(F.col("vat_rate").cast("double"), F.lit(0.0)).alias("vat_rate"),
    ]


def propensity_frames(tables: BillingTables, as_of: int, horizon_days: int = 7) -> PropensityFrames:
    """Labelled features of the accounts blocked at ``as_of - horizon``, and features of those blocked at ``as_of``."""
    horizon = horizon_days * DAY
    train_cut, score_cut = as_of - horizon, as_of

    payments = one_per_payment(tables["temp_payments"])
    paid, amount = F.col("paid"), F.col("amount")
    pay = payments.groupBy("account_id").agg(
        *_payment_aggs(paid, amount, train_cut, as_of, "t"), *_payment_aggs(paid, amount, score_cut, as_of, "s")
    )

    # Distinct tariffs per cut-off without distinct aggregates: one row per
    # (account, tariff) first, then per account.
    history = tables["tariffs_history"].filter(F.col("account_id").isNotNull() & F.col("link_date").isNotNull())
    changed = F.unix_seconds("link_date")
    per_tariff = history.groupBy("account_id", "tariff_id").agg(
        *_history_aggs(changed, train_cut, "t"),
        *_history_aggs(changed, score_cut, "s"),
        F.max(F.when(changed < train_cut, F.struct("link_date", "id"))).alias("last"),
        F.count(F.when((changed >= train_cut) & (changed < as_of), 1)).alias("moved"),
    )
    hist = per_tariff.groupBy("account_id").agg(
        *_account_history("t"),
        *_account_history("s"),
        F.max(F.when(F.col("last").isNotNull(), F.struct("last", "tariff_id"))).alias("last_before"),
        F.sum("moved").alias("moved_since"),
    )

    accounts = tables["accounts"].select(
        F.col("id").alias("account_id"),
        (F.coalesce(F.col("balance"), F.lit(0)) + F.coalesce(F.col("credit"), F.lit(0))).cast("double").alias("available_now"),
        "vat_rate",
    )
    zero_counts = {
        f"{name}_{tag}": 0
        for name in ("payments_before", "paid_before", "refunds_before", "payments_last_week", "paid_last_week", "paid_since", "positive_since", "tariff_changes", "distinct_tariffs")
        for tag in ("t", "s")
    }
    then = _blocked_then(tables.policy)
    blocked_now = F.col("blocked_links").isNotNull()
    # One row per account blocked then or now, saved once: fitting the scaler, fitting
    # the model and scoring each read it, and none should rescan the payments.
    base = settle(
        accounts.join(blocked_accounts(tables), "account_id", "left")
        .join(hist, "account_id", "left")
        .filter(blocked_now | (then["blocked_links"] > 0))
        .join(pay, "account_id", "left")
        .fillna(zero_counts)
    )
    # A restored account has paid enough, whatever the restored tariff left of its balance.
    label = ((F.col("positive_since_t") > 0) & ((F.col("available_now") >= 0) | ~F.col("blocked_now"))).cast("double").alias("label")
    past = base.withColumn("blocked_now", blocked_now).withColumns(then).filter("blocked_links > 0")
    training = past.select("account_id", *_features_at(past, train_cut, "t"), label)
    base = base.filter(blocked_now)
    scoring = base.select("account_id", F.col("available_now").alias("available_balance"), *_features_at(base, score_cut, "s"))
    return PropensityFrames(training, scoring)


def propensity_pipeline(reg_param: float = 0.01, max_iter: int = 50, features: tuple[str, ...] = FEATURES) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter),
        ]
    )


def fit(training: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> PipelineModel:
    return propensity_pipeline(reg_param, max_iter).fit(training)


def positive_probability(predictions: DataFrame) -> Column:
    return vector_to_array(predictions["probability"])[1]


def score(model: PipelineModel | None, scoring: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Scoring rows with ``score``, the probability of paying enough within the horizon, and ``likely``.

    Without a model every row gets ``threshold``.
    """
    predicted = model.transform(scoring) if model else scoring
    probability = positive_probability(predicted) if model else F.lit(threshold)
    return predicted.select(
        "account_id",
        F.col("blocked_links").cast("bigint").alias("blocked_links"),
        F.col("internet").cast("boolean").alias("internet"),
        F.col("domain").cast("boolean").alias("domain"),
        F.col("hosting").cast("boolean").alias("hosting"),
        "available_balance",
        F.col("payments_before").cast("bigint").alias("payments_before"),
        probability.alias("score"),
        (probability >= threshold).alias("likely"),
    )


def holdout_auc(training: DataFrame, held_out: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> float:
    """Area under the ROC curve on rows the model was not fitted on."""
    predicted = fit(training, reg_param, max_iter).transform(held_out)
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC").evaluate(predicted)


def reactivation_propensity(tables: BillingTables, as_of: int, horizon_days: int = 7) -> DataFrame:
    """Fit on the past horizon of every account blocked at its start, then score every blocked account for the next one.

    If no account was blocked back then, there is nothing to learn, and all get the same score.
    """
    frames = propensity_frames(tables, as_of, horizon_days)
    model = None if frames.training.isEmpty() else fit(frames.training)
    return score(model, frames.scoring)
