import json

import pytest

from hoopstack import jobs
from hoopstack.plans import model as md
from hoopstack.plans import quality as qc
from hoopstack.plans import store as st
from hoopstack.sources.raw import PEOPLE_RECORDS, RAW_TABLES
from tests.compare import assert_same_rows

CASES = [
    (jobs.holdout_split, md.HOLDOUT_SPLIT_SQL),
    (jobs.feature_vectors, md.FEATURE_VECTORS_SQL),
    (jobs.baseline_metrics, md.BASELINE_METRICS_SQL),
    (jobs.export_training_splits, md.EXPORT_COUNTS_SQL),
    (jobs.validate_raw_inputs, qc.raw_profile_sql(RAW_TABLES)),
    (jobs.raw_duplicate_counts, qc.raw_duplicate_counts_sql(RAW_TABLES + (PEOPLE_RECORDS,))),
    (jobs.build_warehouse, st.STORED_COUNTS_SQL),
    (jobs.list_tables, st.LIST_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def _plain_parse(payload):
    """Strict JSON reading of one person record, as plain Python."""
    def reject(token):
        raise ValueError(token)
    try:
        doc = json.loads(payload, parse_constant=reject)
    except ValueError:
        return None, None, True
    if not isinstance(doc, dict):
        return None, None, True
    name = doc.get("name")
    age = doc.get("age")
    name = name if isinstance(name, str) else None
    age = age if isinstance(age, int) and not isinstance(age, bool) and -2**63 <= age < 2**63 else None
    return name, age, False


def test_json_scan_matches_plain_python(spark, odd_dir, duck_odd):
    want = sorted((rid, *_plain_parse(p))
                  for rid, p in duck_odd.execute("SELECT record_id, payload FROM people_records").fetchall())
    got = sorted(tuple(r) for r in jobs.json_scan(spark, odd_dir).collect())
    assert got == want
    streamed = sorted(tuple(r) for r in jobs.stream_people_records(spark, odd_dir).collect())
    assert streamed == sorted((r, n, a) for r, n, a, bad in want if not bad)
