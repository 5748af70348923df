"""Decisions on hand-worked cases at each boundary of the lanes."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tariffwake.operators import changes, history
from tariffwake.operators.candidates import RECORD_COLUMNS
from tariffwake.plans import cycle
from tariffwake.plans.runs import next_queue
from tests.cases import BLOCKED, PAID, D, T, ip_group, snapshot, with_rows


def classified(spark, rows):
    c, _ = cycle.internet_run(snapshot(spark, rows), T)
    return [r.asDict() for r in c.collect()]


def records(spark, rows, lane="cycle"):
    t = snapshot(spark, rows)
    if lane == "cycle":
        df = cycle.activation_cycle(t, T).records
    else:
        df = cycle.internet_run(t, T)[1]
    return sorted((r.asDict() for r in df.select(*RECORD_COLUMNS).collect()), key=lambda r: (r["kind"], r["tariff_link_id"], r["user_id"], r["cost"]))


def change_set(spark, rows):
    t = snapshot(spark, rows)
    recs = cycle.internet_run(t, T)[1]
    return changes.ChangeSet(recs, t["service_links"], t["services_data"], t.policy)


def test_defaults_give_a_fixed_record_on_the_accounts_period(spark):
    (rec,) = records(spark, None)
    assert (rec["kind"], rec["tariff_current"], rec["discount_period_id"], rec["first_payment_id"]) == ("fixed", 2001, 1, 1)
    assert rec["cost"] == Decimal("100")


def test_one_cent_short_is_refused_and_the_payment_still_purged(spark):
    rows = with_rows(accounts=[(1, D("99.99"), D(0), D(0), D(0))])
    (c,) = classified(spark, rows)
    assert c["outcome"] == "insufficient_funds"
    t = snapshot(spark, rows)
    assert next_queue(t, "internet", cycle.internet_run(t, T)[1]).count() == 0


def test_credit_counts_and_vat_applies(spark):
    (c,) = classified(spark, with_rows(accounts=[(1, D(10), D(100), D("0.10"), D(0))]))
    assert c["cost"] == Decimal("110") and c["balance"] == Decimal("110") and c["outcome"] == "fixed"


def test_taxes_compound(spark):
    (c,) = classified(spark, with_rows(accounts=[(1, D("123.50"), D(0), D("0.18"), D("0.05"))]))
    assert c["cost"] == Decimal("123.9") and c["outcome"] == "insufficient_funds"


def test_exactly_five_days_left_is_not_enough(spark):
    (c,) = classified(spark, with_rows(account_tariff_link=[(100, 1, 497, 2001, 2, 0)]))
    assert c["has_enough_time"] == 0 and c["outcome"] == "period_ending"


def test_flexible_tariff_moves_to_the_period_of_the_day(spark):
    (rec,) = records(spark, with_rows(account_tariff_link=[(100, 1, 498, 2002, 2, 0)]))
    assert (rec["kind"], rec["discount_period_id"]) == ("flexible", 5)


def test_missing_flexible_period_keeps_the_record_but_changes_nothing(spark):
    rows = with_rows(account_tariff_link=[(100, 1, 498, 2002, 2, 0)])
    rows["discount_periods"] = [p for p in rows["discount_periods"] if p[0] != 5]
    (rec,) = records(spark, rows)
    assert rec["kind"] == "flexible" and rec["discount_period_id"] is None
    assert change_set(spark, rows).rows().count() == 0


def test_wholesale_price_replaces_the_periodic_one(spark):
    (c,) = classified(spark, with_rows(account_tariff_link=[(100, 1, 1171, 2003, 1, 0)]))
    assert c["cost"] == Decimal("500") and c["once_service_id"] == 900 and c["outcome"] == "insufficient_funds"


def test_excluded_target_gives_no_candidate(spark):
    assert classified(spark, with_rows(account_tariff_link=[(100, 1, 497, 1161, 1, 0)])) == []


def test_deleted_rows_give_no_candidate(spark):
    base = with_rows()
    cases = [
        {"account_tariff_link": [(100, 1, 497, 2001, 1, 1)]},
        {"users_accounts": [(10, 1, 1)]},
        {"services_data": [(1, 2001, 3, 1, 1, "traffic 2001")] + base["services_data"][1:]},
        {"periodic_services_data": [(1, D(100), 1)] + base["periodic_services_data"][1:]},
    ]
    for change in cases:
        assert classified(spark, with_rows(**change)) == [], change


def test_repeated_payments_merge_into_the_lowest_id(spark):
    rows = with_rows(temp_payments=[(7, 1, 0, D(1), PAID, None), (3, 1, 0, D(1), PAID, None), (9, 1, 0, D(1), PAID, None)])
    (rec,) = records(spark, rows)
    assert rec["first_payment_id"] == 3


def test_two_users_give_two_records_but_one_link_change(spark):
    rows = with_rows(users_accounts=[(10, 1, 0), (11, 1, 0)])
    assert len(records(spark, rows)) == 2
    assert change_set(spark, rows).updates.count() == 1


def test_each_price_is_tested_alone(spark):
    link = [(100, 1, 497, 2004, 1, 0)]
    assert len(records(spark, with_rows(account_tariff_link=link, accounts=[(1, D(70), D(0), D(0), D(0))]))) == 2
    assert len(records(spark, with_rows(account_tariff_link=link, accounts=[(1, D(60), D(0), D(0), D(0))]))) == 1


def test_fixed_record_takes_the_period_of_the_lowest_live_link(spark):
    rows = with_rows(account_tariff_link=[(90, 1, 2001, 2001, 2, 0), (100, 1, 497, 2001, 1, 0)])
    (rec,) = records(spark, rows)
    assert (rec["tariff_link_id"], rec["discount_period_id"]) == (100, 2)


def test_null_vat_is_an_invalid_amount(spark):
    (c,) = classified(spark, with_rows(accounts=[(1, D(100), D(0), None, D(0))]))
    assert c["outcome"] == "invalid_amount"


def domain_and_hosting(balance):
    return with_rows(
        accounts=[(1, D(balance), D(0), D(0), D(0))],
        account_tariff_link=[(100, 1, 497, 2001, 1, 0), (101, 1, 940, 940, 1, 0), (102, 1, 941, 941, 1, 0)],
        tariffs_history=[(1, 1, 188, datetime(2023, 1, 1)), (2, 1, 2040, datetime(2023, 2, 1))],
    )


def test_domain_then_hosting_on_the_same_balance(spark):
    recs = records(spark, domain_and_hosting(50))
    assert [(r["kind"], r["tariff_current"], r["tariff_link_id"]) for r in recs] == [("domain", 188, 101), ("hosting", 2040, 102)]
    t = snapshot(spark, domain_and_hosting(50))
    assert next_queue(t, "cycle", cycle.activation_cycle(t, T).records).count() == 0


def test_short_of_the_domain_fee_never_reaches_hosting(spark):
    assert records(spark, domain_and_hosting(40)) == []


def test_domain_without_hosting_leaves_the_payment_at_14(spark):
    rows = with_rows(
        account_tariff_link=[(101, 1, 940, 940, 1, 0)],
        tariffs_history=[(1, 1, 188, datetime(2023, 1, 1))],
    )
    (rec,) = records(spark, rows)
    assert rec["kind"] == "domain"
    t = snapshot(spark, rows)
    left = next_queue(t, "cycle", cycle.activation_cycle(t, T).records).collect()
    assert [(r.id, r.is_locked) for r in left] == [(1, 14)]


def test_newest_by_id_and_by_date_can_differ(spark):
    rows = with_rows(tariffs_history=[(1, 1, 189, datetime(2023, 6, 1)), (2, 1, 188, datetime(2023, 1, 1))])
    t = snapshot(spark, rows)
    assert history.latest_domain_tariff(t).collect()[0].tariff_id == 188
    assert history.last_domain_tariff_by_date(t).collect()[0].tariff_id == 189


def test_hosting_restores_the_newest_tariff_outside_the_deny_list(spark):
    rows = with_rows(
        account_tariff_link=[(102, 1, 941, 941, 1, 0)],
        tariffs_history=[(1, 1, 2040, None), (2, 1, 2001, None), (3, 1, 941, None)],
    )
    (rec,) = records(spark, rows)
    assert (rec["kind"], rec["tariff_current"]) == ("hosting", 2001)


def test_two_domain_links_still_route_one_queue_row(spark):
    from tariffwake.operators.queue import route_payments

    t = snapshot(spark, with_rows(account_tariff_link=[(101, 1, 940, 940, 1, 0), (103, 1, 940, 940, 1, 0)]))
    routed = route_payments(t["temp_payments"], t["account_tariff_link"]).collect()
    assert [(r.id, r.is_locked) for r in routed] == [(1, 12)]


def flexible_with_traffic_links(service_links):
    return with_rows(account_tariff_link=[(100, 1, 498, 2002, 2, 0)], service_links=service_links)


def test_flexible_relink_carries_the_first_blocked_links_groups(spark):
    # Made-up addresses and credentials.
    g11 = [ip_group("10.0.0.1", "cid-a", 0, 7, "login-a", "secret-a"), ip_group("10.0.0.2", "cid-b", 1, 8, "login-b", "secret-b")]
    g12 = [ip_group("10.0.0.3", "cid-c", 0, 9, "login-c", "secret-c"), ip_group("10.0.0.4", "cid-d", 0, 9, "login-d", "secret-d")]
    rows = flexible_with_traffic_links([(11, 1, BLOCKED, 3, g11, [5, 6]), (12, 1, BLOCKED, 3, g12, [7])])
    cs = change_set(spark, rows)
    groups = sorted((r.pos, r.ip, r.login, r.password, r.router_id) for r in cs.groups.collect())
    assert groups == [(0, "10.0.0.1", "login-a", "secret-a", 0), (1, "10.0.0.2", "login-b", "secret-b", 0)]
    assert sorted(r.tc_id for r in cs.quotas.collect()) == [5, 6]
    assert "secret" not in str(cs.rows().collect())


def test_flexible_relink_without_a_blocked_link_carries_nothing(spark):
    rows = flexible_with_traffic_links([(11, 1, "Other tariff", 3, [ip_group("10.0.0.1", None, 0, 1, "l", "p")], [5])])
    cs = change_set(spark, rows)
    assert cs.relinks.count() == 1 and cs.new_services.count() == 1
    assert cs.groups.count() == 0 and cs.quotas.count() == 0


def test_router_resets_cover_every_traffic_link_of_the_account(spark):
    g = [ip_group("10.0.0.1", None, 0, 4, "l1", "p1")]
    rows = with_rows(service_links=[(11, 1, BLOCKED, 3, g, None), (12, 1, "Other", 3, g + g, None), (13, 1, BLOCKED, 2, None, None)])
    resets = sorted((r.slink_id, r.pos, r.old_router_id, r.router_id) for r in change_set(spark, rows).resets.collect())
    assert resets == [(11, 0, 4, 0), (12, 0, 4, 0), (12, 1, 4, 0)]


def test_blocked_name_must_match_exactly(spark):
    near = [" " + BLOCKED, BLOCKED + " ", BLOCKED.upper(), None]
    rows = with_rows(service_links=[(20 + i, 1, name, 3, [], []) for i, name in enumerate(near)] + [(30, 1, BLOCKED, 2, None, None)])
    assert changes.first_blocked_service_link(snapshot(spark, rows)["service_links"]).count() == 0


def test_merge_router_resets_changes_only_listed_groups(spark):
    g = [ip_group("10.0.0.1", None, 0, 4, "l1", "p1"), ip_group("10.0.0.2", None, 0, 5, "l2", "p2")]
    t = snapshot(spark, with_rows(service_links=[(11, 1, BLOCKED, 3, g, None), (12, 2, "Other", 3, g, None)]))
    resets = spark.createDataFrame([(11, 1)], "slink_id bigint, pos int")
    merged = {r.slink_id: [x.router_id for x in r.ip_groups] for r in changes.merge_router_resets(t["service_links"], resets).collect()}
    assert merged == {11: [4, 0], 12: [4, 5]}


def test_null_states_survive_and_unknown_states_stay(spark):
    from tariffwake.operators.queue import queue_after_cycle

    rows = with_rows(temp_payments=[(1, 1, None, D(1), PAID, None), (2, 1, 7, D(1), PAID, None), (3, 1, 3, D(1), PAID, None)])
    t = snapshot(spark, rows)
    left = queue_after_cycle(t["temp_payments"], t["account_tariff_link"], spark.createDataFrame([], "account_id bigint"))
    assert sorted((r.id, r.is_locked) for r in left.collect()) == [(1, None), (2, 7)]


def test_flexible_period_row_exists_even_without_a_match(spark):
    from tariffwake.operators.periods import flexible_period

    rows = with_rows()
    rows["discount_periods"] = [p for p in rows["discount_periods"] if p[1] != 15]
    (row,) = flexible_period(snapshot(spark, rows), T).collect()
    assert (row.day_of_month, row.discount_period_id) == (15, None)


def test_account_period_keeps_a_null_period(spark):
    from tariffwake.operators.periods import account_period

    t = snapshot(spark, with_rows(account_tariff_link=[(90, 1, 2001, 2001, None, 0), (100, 1, 497, 2001, 1, 0)]))
    (row,) = account_period(t).collect()
    assert (row.link_id, row.discount_period_id) == (90, None)


def test_display_amounts_round_half_away_from_zero(spark):
    from tariffwake.functions.text import display_amount

    values = ["2.345", "-2.345", "12.50", "7.00", "0", "100", "100.10", "-0.001"]
    df = spark.createDataFrame([(Decimal(v),) for v in values], "v decimal(38,10)")
    got = [r[0] for r in df.select(display_amount(F.col("v"))).collect()]
    assert got == ["2.35", "-2.35", "12.5", "7", "0", "100", "100.1", "0"]
