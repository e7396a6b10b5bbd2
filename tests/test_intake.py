"""The report on rejected items against the jobs that find them, over several runs with one output root."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.plans import jobs
from millrace.plans import reference_sql as sql
from millrace.sinks.tables import VersionedTable
from tests.conftest import data_dir, duck_over


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_match_what_is_stored(spark, tmp_path, folder):
    tables, root = data_dir(folder), str(tmp_path / "rejects")
    report = jobs.report_intake(spark, tables, root)
    rows = {(r.source, r.reason): r for r in report.collect()}
    assert list(Counter(source for source, _ in sorted(rows)).values()) == [1, 3, 2, 2]

    con = duck_over(tables)
    for source, query in (("sensor_topic", sql.MALFORMED_SENSOR_LINES_SQL), ("worker_files", sql.WORKER_DOCUMENT_REJECTS_SQL)):
        expected = dict(con.execute(f"SELECT reason, count(*) FROM ({query}) GROUP BY reason").fetchall())
        assert {reason: r.rejected for (s, reason), r in rows.items() if s == source and r.rejected} == expected
    messages = con.execute('SELECT count(*) FROM (SELECT DISTINCT topic, "partition", "offset" FROM sensor_topic)').fetchone()[0]
    assert {r.total for (s, _), r in rows.items() if s == "sensor_topic"} == {messages}

    for source in {s for s, _ in rows}:
        of_source = [r for (s, _), r in rows.items() if s == source]
        location, = {r.location for r in of_source}
        stored = VersionedTable(spark, location).read()
        assert stored.count() == sum(r.rejected for r in of_source)
        assert stored.filter(F.col("reason").isNull()).isEmpty()


def test_same_places_on_every_run(spark, tmp_path):
    tables, root = data_dir("sf0.001"), str(tmp_path / "rejects")
    first = sorted(map(tuple, jobs.report_intake(spark, tables, root).collect()))
    assert sorted(map(tuple, jobs.report_intake(spark, tables, root).collect())) == first
