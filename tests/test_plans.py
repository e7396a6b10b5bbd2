"""Physical plans: filters reach the scan, hot paths stay in the JVM, bounded broadcasts."""

from __future__ import annotations

from millrace.plans import jobs
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_last_name_filter_reaches_scan(spark):
    plan = plan_of(jobs.find_workers_by_last_name(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(LastName), EqualTo(LastName,Morvek)]" in plan


def test_word_lookup_filter_reaches_scan(spark):
    plan = plan_of(jobs.lookup_word_sql(spark, data_dir("sf0.001")))
    assert "EqualTo(word,test)" in plan


def test_counts_column_reads_one_column(spark):
    plan = plan_of(jobs.word_counts_only(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<counts:int>" in plan


def test_counting_and_changes_run_without_python(spark):
    tables = data_dir("sf0.001")
    for df in (jobs.count_labels(spark, tables), jobs.count_words(spark, tables),
               jobs.apply_worker_changes(spark, tables), jobs.decode_topics(spark, tables)):
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_label_count_aggregates_before_the_join(spark):
    plan = plan_of(jobs.count_labels(spark, data_dir("sf0.001")))
    assert "partial_count" in plan


def _parse_below_first_exchange(df) -> bool:
    """True when the parse (a Generate) runs before any shuffle, reading the plan bottom-up."""
    lines = plan_of(df).splitlines()
    order = [("Generate" in line, "Exchange" in line) for line in reversed(lines)]
    for is_generate, is_exchange in order:
        if is_exchange:
            return False
        if is_generate:
            return True
    return False


def test_plan_depends_on_input_splits(spark):
    from millrace.plans.sensor_batch import average_topic
    from millrace.sources.topics import TopicSource
    from millrace.workspace import fresh_folder

    single = f"{data_dir('sf0.001')}/sensor_topic.parquet"
    assert not _parse_below_first_exchange(average_topic(spark, TopicSource.landed(single), on_error="drop"))
    many = fresh_folder(spark, "many-splits")
    slots = spark.sparkContext.defaultParallelism
    spark.read.parquet(single).repartition(slots * 2).write.parquet(many)
    assert _parse_below_first_exchange(average_topic(spark, TopicSource.landed(many), on_error="drop"))
