"""Change sets for the system of record.

The billing client applies activations one remote call at a time; here each
kind of request is produced in bulk as a table.  Records are first reduced
to one per link, the first by an ordering key: for records that is
``(first_payment_id, tariff_link_id, user_id, cost)``, for imported
documents ``(batch_id, pos)``.  Every reduction groups by
``(account_id, tariff_link_id)`` so it reuses the account partitioning of
the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffwake.operators.queue import live
from tariffwake.policy import Policy
from tariffwake.sources.tables import BILLING_SCHEMAS

IP_GROUPS = BILLING_SCHEMAS["service_links"]["ip_groups"].dataType
RECORD_ORDER = ("first_payment_id", "tariff_link_id", "user_id", "cost")
CHANGE_COLUMNS = ("step", "op", "account_id", "link_id", "tariff_id", "discount_period_id", "slink_id", "service_id", "pos", "value")
LINK_FIELDS = ("kind", "user_id", "account_id", "discount_period_id", "tariff_link_id", "tariff_current")


def record_order() -> F.Column:
    return F.struct(*[F.col(c) for c in RECORD_ORDER])


def first_per_link(records: DataFrame, order: F.Column | None = None) -> DataFrame:
    """One record per link, the first by ``order``; keeps the order as ``rank_key``."""
    order = record_order() if order is None else order
    payload = F.struct(*[F.col(c) for c in LINK_FIELDS])
    chosen = records.groupBy("account_id", "tariff_link_id").agg(F.min(F.struct(order.alias("rank_key"), payload.alias("r"))).alias("m"))
    return chosen.select(F.col("m.rank_key").alias("rank_key"), *[F.col(f"m.r.{c}").alias(c) for c in LINK_FIELDS])


def fixed_link_changes(links: DataFrame) -> DataFrame:
    """Tariff updates in place: same link, target tariff, the record's period, effective now."""
    return links.filter(F.col("kind") == "fixed").select(
        "tariff_link_id",
        F.lit("update").alias("op"),
        "account_id",
        "user_id",
        F.col("tariff_current").alias("tariff_id"),
        "discount_period_id",
        F.lit(1).alias("change_now"),
    )


def router_resets(changed_accounts: DataFrame, service_links: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Router reset of every IP group on every traffic service link of the changed accounts."""
    accounts = changed_accounts.select("account_id").distinct()
    traffic = service_links.filter(F.col("service_type") == policy.traffic_service_type).join(accounts, "account_id", "left_semi")
    groups = traffic.select("slink_id", "account_id", F.posexplode("ip_groups").alias("pos", "g"))
    return groups.select(
        "slink_id",
        F.col("pos").cast("int").alias("pos"),
        "account_id",
        F.col("g.router_id").alias("old_router_id"),
        F.lit(0).cast("bigint").alias("router_id"),
    )


def flexible_links(links: DataFrame) -> DataFrame:
    """Flexible links that can be relinked: a NULL flexible period unlinks nothing."""
    return links.filter((F.col("kind") == "flexible") & F.col("discount_period_id").isNotNull())


def flexible_unlinks(links: DataFrame) -> DataFrame:
    return flexible_links(links).select("tariff_link_id", F.lit("unlink").alias("op"), "account_id", "user_id")


def flexible_relinks(links: DataFrame) -> DataFrame:
    """New links to the target on the flexible period; the billing system assigns their ids."""
    return flexible_links(links).select(
        F.col("tariff_link_id").alias("replaces_link_id"),
        F.lit("insert").alias("op"),
        "account_id",
        "user_id",
        F.col("tariff_current").alias("tariff_id"),
        "discount_period_id",
        F.lit(1).alias("change_now"),
        "rank_key",
    )


def default_traffic_services(services: DataFrame, policy: Policy = Policy()) -> DataFrame:
    return live(services).filter((F.col("link_by_default") == 1) & (F.col("service_type") == policy.traffic_service_type)).select(
        "tariff_id", F.col("id").alias("service_id")
    )


def default_service_links(relinks: DataFrame, services: DataFrame, policy: Policy = Policy(), broadcast_services: bool = True) -> DataFrame:
    defaults = default_traffic_services(services, policy)
    if broadcast_services:
        defaults = F.broadcast(defaults)
    return relinks.join(defaults, "tariff_id").select(
        "replaces_link_id", "service_id", "account_id", F.lit(1).alias("cost_coef"), "rank_key"
    )


def blocked_service_links(service_links: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Traffic service links still on the blocked tariff, by exact name."""
    return service_links.filter(
        (F.col("service_type") == policy.traffic_service_type) & (F.col("tariff_name") == F.lit(policy.blocked_tariff_name))
    )


def _size0(c: str) -> F.Column:
    return F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.size(c)).cast("int")


def first_blocked_service_link(service_links: DataFrame, policy: Policy = Policy(), with_settings: bool = False) -> DataFrame:
    """Per account, the lowest-id blocked traffic service link."""
    payload = [F.col("slink_id"), _size0("ip_groups").alias("n_ip_groups"), _size0("quota_tclass_ids").alias("n_quotas")]
    if with_settings:
        payload += [F.col("ip_groups"), F.col("quota_tclass_ids")]
    first = blocked_service_links(service_links, policy).groupBy("account_id").agg(F.min(F.struct(*payload)).alias("f"))
    return first.select("account_id", "f.*")


def settings_sources(relinks: DataFrame, service_links: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Per account with relinks: its first relink and the blocked link whose settings it carries."""
    first_relink = relinks.groupBy("account_id").agg(F.min(F.struct("rank_key", "replaces_link_id")).alias("f")).select(
        "account_id", F.col("f.replaces_link_id").alias("replaces_link_id")
    )
    candidates = service_links.join(first_relink.select("account_id"), "account_id", "left_semi")
    source = first_blocked_service_link(candidates, policy, with_settings=True)
    return first_relink.join(source, "account_id")


def carry_ip_groups(new_services: DataFrame, sources: DataFrame) -> DataFrame:
    """Each IP group of the source link onto each default service of the account's first relink."""
    groups = sources.select("replaces_link_id", F.posexplode("ip_groups").alias("pos", "g"))
    return new_services.join(groups, "replaces_link_id").select(
        "replaces_link_id",
        "service_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("g.ip_address").alias("ip"),
        F.col("g.iptraffic_allowed_cid").alias("allowed_cid"),
        F.col("g.dont_use_fw").alias("is_skip_rfw"),
        F.col("g.iptraffic_login").alias("login"),
        F.col("g.iptraffic_password").alias("password"),
        F.lit(0).cast("bigint").alias("router_id"),
        F.lit(1).alias("is_skip_radius"),
        "account_id",
    )


def carry_quotas(new_services: DataFrame, sources: DataFrame) -> DataFrame:
    quotas = sources.select("replaces_link_id", F.posexplode("quota_tclass_ids").alias("pos", "tc_id"))
    return new_services.join(quotas, "replaces_link_id").select(
        "replaces_link_id", "service_id", F.col("pos").cast("int").alias("pos"), "tc_id", "account_id"
    )


def service_requests(new_services: DataFrame, relinks: DataFrame, sources: DataFrame) -> DataFrame:
    """All that is needed to attach each default service: its link's target and period, and the settings it carries.

    The rows hold logins and passwords.  Services that carry nothing have empty arrays.
    """

    def carried(g: F.Column) -> F.Column:
        return F.struct(
            g["ip_address"].alias("ip"),
            g["iptraffic_allowed_cid"].alias("allowed_cid"),
            g["dont_use_fw"].alias("is_skip_rfw"),
            g["iptraffic_login"].alias("login"),
            g["iptraffic_password"].alias("password"),
            F.lit(0).cast("bigint").alias("router_id"),
            F.lit(1).alias("is_skip_radius"),
        )

    rows = new_services.drop("rank_key").join(relinks.select("replaces_link_id", "tariff_id", "discount_period_id"), "replaces_link_id")
    rows = rows.join(sources.select("replaces_link_id", "ip_groups", "quota_tclass_ids"), "replaces_link_id", "left")
    return rows.select(
        "replaces_link_id",
        "service_id",
        "account_id",
        "tariff_id",
        "discount_period_id",
        "cost_coef",
        F.transform(F.coalesce("ip_groups", F.from_json(F.lit("[]"), IP_GROUPS)), carried).alias("ip_groups"),
        F.coalesce("quota_tclass_ids", F.array().cast("array<bigint>")).alias("quotas"),
    )


def _change(df: DataFrame, step: int, op: str, **cols: F.Column | None) -> DataFrame:
    out = [F.lit(step).alias("step"), F.lit(op).alias("op"), F.col("account_id").alias("account_id")]
    types = {"link_id": "bigint", "tariff_id": "bigint", "discount_period_id": "bigint", "slink_id": "bigint", "service_id": "bigint", "pos": "int", "value": "bigint"}
    for name, dtype in types.items():
        value = cols.get(name)
        out.append((value if value is not None else F.lit(None)).cast(dtype).alias(name))
    return df.select(*out)


def fixed_change_rows(updates: DataFrame, resets: DataFrame) -> DataFrame:
    """Steps 1 (update) and 2 (router_reset) of a change set."""
    return _change(
        updates, 1, "update", link_id=F.col("tariff_link_id"), tariff_id=F.col("tariff_id"), discount_period_id=F.col("discount_period_id")
    ).unionByName(_change(resets, 2, "router_reset", slink_id=F.col("slink_id"), pos=F.col("pos"), value=F.col("router_id")))


def flexible_change_rows(unlinks: DataFrame, relinks: DataFrame, new_services: DataFrame, groups: DataFrame, quotas: DataFrame) -> DataFrame:
    """Steps 3 to 7: unlink, insert, attach_service, ip_group and quota; credentials stay out."""
    return (
        _change(unlinks, 3, "unlink", link_id=F.col("tariff_link_id"))
        .unionByName(_change(relinks, 4, "insert", link_id=F.col("replaces_link_id"), tariff_id=F.col("tariff_id"), discount_period_id=F.col("discount_period_id")))
        .unionByName(_change(new_services, 5, "attach_service", link_id=F.col("replaces_link_id"), service_id=F.col("service_id")))
        .unionByName(_change(groups, 6, "ip_group", link_id=F.col("replaces_link_id"), service_id=F.col("service_id"), pos=F.col("pos"), value=F.col("router_id")))
        .unionByName(_change(quotas, 7, "quota", link_id=F.col("replaces_link_id"), service_id=F.col("service_id"), pos=F.col("pos"), value=F.col("tc_id")))
    )


class ChangeSet:
    """All change requests derived from a set of internet records."""

    def __init__(self, records: DataFrame, service_links: DataFrame, services: DataFrame, policy: Policy = Policy(), order: F.Column | None = None, broadcast_services: bool = True):
        records = records.filter(F.col("kind").isin("fixed", "flexible"))
        self.links = first_per_link(records, order)
        self.updates = fixed_link_changes(self.links)
        fixed_accounts = records.filter(F.col("kind") == "fixed").select("account_id")
        self.resets = router_resets(fixed_accounts, service_links, policy)
        self.unlinks = flexible_unlinks(self.links)
        self.relinks = flexible_relinks(self.links)
        self.new_services = default_service_links(self.relinks, services, policy, broadcast_services)
        self.sources = settings_sources(self.relinks, service_links, policy)
        self.groups = carry_ip_groups(self.new_services, self.sources)
        self.quotas = carry_quotas(self.new_services, self.sources)

    def fixed_rows(self) -> DataFrame:
        return fixed_change_rows(self.updates, self.resets)

    def flexible_rows(self) -> DataFrame:
        return flexible_change_rows(self.unlinks, self.relinks, self.new_services, self.groups, self.quotas)

    def rows(self) -> DataFrame:
        return self.fixed_rows().unionByName(self.flexible_rows())

    def service_requests(self) -> DataFrame:
        return service_requests(self.new_services, self.relinks, self.sources)


def merge_router_resets(service_links: DataFrame, resets: DataFrame) -> DataFrame:
    """Next service_links snapshot: reset router_id of the listed IP groups, all else unchanged.

    Positions are gathered per link, so each group holds at most the link's
    own number of IP groups.
    """
    positions = resets.groupBy("slink_id").agg(F.collect_set("pos").alias("_reset"))
    joined = service_links.join(positions, "slink_id", "left")
    zero = F.lit(0).cast("bigint")
    merged = F.when(
        F.col("_reset").isNull(), F.col("ip_groups")
    ).otherwise(
        F.transform("ip_groups", lambda g, i: F.when(F.array_contains(F.col("_reset"), i), g.withField("router_id", zero)).otherwise(g))
    )
    return joined.select(*[merged.alias(c) if c == "ip_groups" else F.col(c) for c in service_links.columns])


def merge_link_changes(links: DataFrame, updates: DataFrame, unlinks: DataFrame, relinks: DataFrame) -> DataFrame:
    """Next account_tariff_link snapshot with a run's updates, unlinks and relinks.

    Updated links take the target as current and next tariff and the
    record's period; unlinked links are marked deleted.  The billing system
    gives a relink its id, so the new link is no row of its own yet: the old
    one holds its tariff and period as ``relink_tariff_id`` and
    ``relink_period_id``.  ``change`` names what happened to each row.
    """
    upd = updates.select(F.col("tariff_link_id").alias("id"), F.col("tariff_id").alias("u_tariff"), F.col("discount_period_id").alias("u_period"), F.lit(True).alias("u"))
    unl = unlinks.select(F.col("tariff_link_id").alias("id"), F.lit(True).alias("x"))
    new = relinks.select(F.col("replaces_link_id").alias("id"), F.col("tariff_id").alias("relink_tariff_id"), F.col("discount_period_id").alias("relink_period_id"))
    base = links.join(upd, "id", "left").join(unl, "id", "left").join(new, "id", "left")
    updated = F.coalesce(F.col("u"), F.lit(False))
    unlinked = F.coalesce(F.col("x"), F.lit(False))
    return base.select(
        "id",
        "account_id",
        F.when(updated, F.col("u_tariff")).otherwise(F.col("tariff_id")).alias("tariff_id"),
        F.when(updated, F.col("u_tariff")).otherwise(F.col("next_tariff_id")).alias("next_tariff_id"),
        F.when(updated, F.col("u_period")).otherwise(F.col("discount_period_id")).alias("discount_period_id"),
        F.when(unlinked, F.lit(1)).otherwise(F.col("is_deleted")).alias("is_deleted"),
        "relink_tariff_id",
        "relink_period_id",
        F.when(updated, F.lit("update")).when(unlinked, F.lit("unlink")).alias("change"),
    )
