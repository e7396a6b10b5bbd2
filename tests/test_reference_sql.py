"""Each job against reference SQL stating the same result, on small and on dirty tables."""

from __future__ import annotations

import pytest

from millrace.plans import jobs
from millrace.plans import reference_sql as sql
from tests.conftest import assert_same_rows, data_dir, duck_over, duck_rows, spark_rows

CASES = [
    ("parse", jobs.parse_sensor_topic, sql.PARSED_SENSOR_READINGS_SQL),
    ("rejects", jobs.quarantine_sensor_topic, sql.MALFORMED_SENSOR_LINES_SQL),
    ("lenient_time", jobs.sensor_event_times, sql.LENIENT_EVENT_TIMES_SQL),
    ("strict_time", jobs.sensor_event_times_strict, sql.STRICT_EVENT_TIMES_SQL),
    ("numeric", jobs.numeric_sensor_readings, sql.NUMERIC_SENSOR_READINGS_SQL),
    ("to_int", jobs.integer_sensor_readings, sql.INTEGER_SENSOR_READINGS_SQL),
    ("average", jobs.average_sensor_topic, sql.SENSOR_AVERAGES_SQL),
    ("average_keyed_stream", jobs.stream_sensor_averages_keyed, sql.SENSOR_AVERAGES_SQL),
    ("average_csv_stream", jobs.stream_sensor_averages_csv, sql.SENSOR_AVERAGES_SQL),
    ("latest_snapshot", jobs.latest_sensor_snapshot, sql.LATEST_SENSOR_SNAPSHOT_SQL),
    ("snapshot_dedupe", jobs.dedupe_sensor_snapshots, sql.SENSOR_SNAPSHOTS_WITHOUT_REPLAYS_SQL),
    ("snapshot_per_run", jobs.sensor_snapshot_per_run, sql.SENSOR_SNAPSHOT_PER_RUN_SQL),
    ("decode", jobs.decode_topics, sql.DECODED_TOPICS_SQL),
    ("partition_replay", jobs.replay_partition, sql.PARTITION_REPLAY_SQL),
    ("console", jobs.console_label_stream, sql.LABEL_TOPIC_VALUES_SQL),
    ("message_lines", jobs.export_message_lines, sql.MESSAGE_LINES_SQL),
    ("label_count", jobs.count_labels, sql.LABEL_COUNTS_SQL),
    ("label_count_stream", jobs.count_labels_streaming, sql.LABEL_COUNTS_SQL),
    ("tokenize", jobs.tokenize_labels, sql.LABEL_TOKENS_SQL),
    ("word_count", jobs.count_words, sql.WORD_COUNTS_SQL),
    ("word_count_view", jobs.stream_word_counts_to_view, sql.WORD_COUNTS_SQL),
    ("word_count_topic", jobs.stream_word_counts_to_topic, sql.WORD_COUNTS_AS_MESSAGES_SQL),
    ("word_scan", jobs.scan_word_table, sql.WORD_TABLE_SQL),
    ("word_lookup", jobs.lookup_word_sql, sql.WORD_LOOKUP_SQL),
    ("word_column", jobs.word_counts_only, sql.WORD_COUNTS_COLUMN_SQL),
    ("word_copy", jobs.copy_word_table, sql.WORD_TABLE_SQL),
    ("word_head", jobs.word_table_head, sql.WORD_TABLE_HEAD_SQL),
    ("workers_scan", jobs.scan_workers, sql.WORKERS_SQL),
    ("workers_by_key", jobs.find_workers_by_changed_keys, sql.WORKERS_BY_CHANGED_KEYS_SQL),
    ("workers_by_name", jobs.find_workers_by_last_name, sql.WORKERS_BY_LAST_NAME_SQL),
    ("workers_by_name_ci", jobs.find_workers_by_last_name_ignore_case, sql.WORKERS_BY_LAST_NAME_IGNORE_CASE_SQL),
    ("workers_by_pattern", jobs.search_workers, sql.WORKERS_BY_PATTERN_SQL),
    ("workers_ordered", jobs.list_workers, sql.WORKERS_ORDERED_SQL),
    ("workers_head", jobs.first_workers, sql.WORKERS_HEAD_SQL),
    ("full_names", jobs.worker_full_names, sql.WORKER_FULL_NAMES_SQL),
    ("record_lines", jobs.export_worker_lines, sql.WORKER_LINES_SQL),
    ("records", jobs.worker_records, sql.WORKER_RECORDS_SQL),
    ("json_write", jobs.write_worker_documents, sql.WORKER_DOCUMENT_ROWS_SQL),
    ("deletes", jobs.delete_workers, sql.WORKERS_AFTER_DELETES_SQL),
    ("inserts", jobs.insert_workers, sql.WORKERS_AFTER_INSERTS_SQL),
    ("updates", jobs.update_workers, sql.WORKERS_AFTER_UPDATES_SQL),
    ("json_read", jobs.read_worker_documents, sql.WORKER_DOCUMENTS_SQL),
    ("json_rejects", jobs.worker_document_rejects, sql.WORKER_DOCUMENT_REJECTS_SQL),
    ("history", jobs.worker_history, sql.WORKER_HISTORY_SQL),
    ("document_load", jobs.load_worker_documents, sql.WORKERS_AFTER_DOCUMENTS_SQL),
    ("reject_summary", jobs.summarize_sensor_rejects, sql.SENSOR_REJECTS_PER_DAY_SQL),
    ("lateness", jobs.sensor_reading_lateness, sql.SENSOR_LATENESS_SQL),
    ("hourly_stream", jobs.stream_hourly_sensor_averages, sql.HOURLY_SENSOR_AVERAGES_WITH_LATE_SQL),
    ("archive", jobs.archive_sensor_readings, sql.SENSOR_READING_ARCHIVE_SQL),
    ("state_intervals", jobs.sensor_state_intervals, sql.SENSOR_STATE_INTERVALS_SQL),
    ("silences", jobs.sensor_silences, sql.SENSOR_SILENCES_SQL),
    ("hourly", jobs.hourly_sensor_averages, sql.HOURLY_SENSOR_AVERAGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, job, reference):
    tables = data_dir(folder)
    expected = duck_rows(duck_over(tables), reference)
    assert_same_rows(spark_rows(job(spark, tables)), expected)
