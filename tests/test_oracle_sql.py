"""Each job agrees with an independent SQL statement of what it returns."""

from pathlib import Path

import pytest

from tariffwake import jobs
from tests.compare import diff, duckdb_rows, rows_of

SQL_DIR = Path(jobs.__file__).resolve().parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
# Jobs that write and read back outputs or run streams are compared on one folder.
WRITING = {"stream_activations", "stream_payment_routing", "stream_audit_events", "restart_interrupted_run", "load_billing_tables"}


def cases():
    for name in NAMES:
        yield pytest.param(name, "sf0.01", id=f"{name}-sf0.01")
        if name not in WRITING:
            yield pytest.param(name, "odd", id=f"{name}-odd")


@pytest.mark.parametrize("name,folder_name", list(cases()))
def test_job_matches_sql(spark, name, folder_name):
    from tests.conftest import data_root

    folder = str(data_root() / folder_name)
    got = rows_of(getattr(jobs, name)(spark, folder))
    want = duckdb_rows(folder, (SQL_DIR / f"{name}.sql").read_text())
    assert got == want, diff(got, want)
