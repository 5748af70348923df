"""Tables stored in buckets of the account give the same run, without shuffling them again."""

import re

from tariffwake import jobs
from tariffwake.plans import cycle
from tariffwake.sources.loading import ACCOUNT_KEYS, open_account_layout, write_account_layout
from tariffwake.sources.tables import BillingTables

SHUFFLED_SCAN = re.compile(r"Exchange hashpartitioning[^\n]*\n(?:\W*(?:Project|Filter|HashAggregate|Sort|ColumnarToRow)[^\n]*\n)*\W*FileScan parquet \S*bucketed_")


def test_a_run_over_bucketed_tables_shuffles_none_of_them(spark, odd, tmp_path):
    tables = BillingTables.load(spark, odd)
    target = str(tmp_path / "laid out")
    write_account_layout(tables, target, 8)
    laid_out = open_account_layout(tables, target)
    for name in ACCOUNT_KEYS:
        assert laid_out[name].schema.fieldNames() == tables[name].schema.fieldNames()
        assert laid_out[name].count() == tables[name].count()

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        candidates = [cycle.internet_run(t, jobs.AS_OF)[0] for t in (laid_out, tables)]
        plan = candidates[0]._jdf.queryExecution().executedPlan().toString()
        rows = [sorted(map(str, df.collect())) for df in candidates]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert rows[0] == rows[1]
    assert "bucketed_" in plan and not SHUFFLED_SCAN.search(plan)
