"""The batch document layout: byte sizes and value order of known documents."""

from __future__ import annotations

import re
from decimal import Decimal

from tariffwake.operators import batches

SCHEMA = "kind string, first_payment_id bigint, user_id bigint, account_id bigint, discount_period_id bigint, tariff_link_id bigint, tariff_current bigint, cost decimal(38,10)"


def documents(spark, rows):
    records = spark.createDataFrame(rows, SCHEMA)
    docs = batches.export_documents(spark, batches.batch_arrays(records))
    return {r["kind"]: r["xml"] for r in docs.collect()}


def dims(xml: str, field: str) -> list[str]:
    body = re.search(rf'<array name="{field}_array" dimension="1" comment="">(.*?)</array>', xml).group(1)
    return re.findall(r"<dim>(.*?)</dim>", body)


def test_empty_document_is_346_bytes(spark):
    docs = documents(spark, [])
    assert set(docs) == {"fixed", "flexible", "domain", "hosting"}
    for xml in docs.values():
        assert len(xml.encode()) == 346
        assert xml.startswith("<urfa><array ") and xml.endswith("</array></urfa>")
        assert "\n" not in xml and "<?xml" not in xml and "/>" not in xml


def test_two_records_in_payment_order_are_506_bytes(spark):
    # Made-up ids with the widths of a real two-record document.
    rows = [
        ("flexible", 1, 10002, 20002, 30001, 400002, 2002, Decimal(0)),
        ("flexible", 2, 10001, 20001, 30001, 400001, 2002, Decimal(0)),
    ]
    xml = documents(spark, rows)["flexible"]
    assert len(xml.encode()) == 506
    assert dims(xml, "user_id") == ["10002", "10001"]
    assert dims(xml, "discount_period_id") == ["30001", "30001"]
    assert dims(xml, "tariff_current") == ["2002", "2002"]


def test_null_period_keeps_its_position_as_an_empty_dim(spark):
    rows = [
        ("flexible", 1, 10002, 20002, None, 400002, 2002, Decimal(0)),
        ("flexible", 2, 10001, 20001, 30001, 400001, 2002, Decimal(0)),
    ]
    xml = documents(spark, rows)["flexible"]
    assert len(xml.encode()) == 501
    assert dims(xml, "discount_period_id") == ["", "30001"]
