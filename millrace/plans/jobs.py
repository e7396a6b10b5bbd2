"""The group's jobs, each over a folder of tables stored as ``<name>.parquet``.

Every function takes the session and the folder and returns the job's result as a
DataFrame. Jobs that write (quarantine tables, new table versions, exports, stream sinks)
do so under fresh folders in the shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.operators import counts, documents, snapshots, timelines, workers
from millrace.operators.ranking import first_rows, with_position
from millrace.operators.sensors import (
    event_times,
    hourly_averages,
    lateness,
    numeric_readings,
    parse_sensor_lines,
    readings_as_int,
    reject_summary,
    sensor_line_rejects,
)
from millrace.plans import sensor_batch
from millrace.plans.intake import Intake, report_rejects
from millrace.sinks.archive import ReadingArchive
from millrace.sinks.tables import KeyedTable, VersionedTable, copy_table, write_json_lines, write_text_lines
from millrace.sources.tables import load_table, register_table_view
from millrace.sources.topics import (
    MESSAGE_ID,
    TopicSource,
    decode_snapshot,
    decoded,
    distinct_messages,
    read_partition,
    read_topic,
    spread_over_slots,
)
from millrace.streaming import sensor_jobs, topic_jobs
from millrace.streaming.runner import UNTIL_CAUGHT_UP
from millrace.workspace import fresh_folder, stored_bytes

SENSOR_TOPIC = "sensor_topic"
LABEL_TOPIC = "label_topic"
#: Stored bytes of a topic that one task handles, about.
PART_BYTES = 16 << 20


def table_path(tables: str, name: str) -> str:
    """The file of table ``name`` in the folder."""
    return f"{tables.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Table ``name`` of the folder as a DataFrame."""
    return spark.read.parquet(table_path(tables, name))


def topic(tables: str, name: str) -> TopicSource:
    """The landed topic ``name`` of the folder as a topic source."""
    return TopicSource.landed(table_path(tables, name))


def topic_parts(spark: SparkSession, tables: str, name: str) -> int:
    """Into how many parts a landed topic is cut so that a task can sort one in memory."""
    return max(1, -(-stored_bytes(spark, table_path(tables, name)) // PART_BYTES))


def state_partitions(spark: SparkSession, tables: str, name: str) -> int:
    """Partitions for a new stream's state: one per task slot of the cluster, or more for a large landed topic.

    A first run takes the whole topic in one batch, so its tasks must not grow with the topic.
    """
    return max(spark.sparkContext.defaultParallelism, topic_parts(spark, tables, name))


def run_stamp() -> dt.datetime:
    """The start time of a streaming run, whole seconds, UTC."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


# --- sensor lines ----------------------------------------------------------------------

def parse_sensor_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Typed readings of every well-formed sensor message (drop mode)."""
    return sensor_batch.topic_readings(spark, topic(tables, SENSOR_TOPIC), on_error="drop")


def quarantine_sensor_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Stores the malformed sensor messages, with their reason, in a quarantine table."""
    quarantine = VersionedTable(spark, fresh_folder(spark, "sensor-quarantine"))
    quarantine.commit(sensor_batch.topic_rejects(spark, topic(tables, SENSOR_TOPIC)))
    return quarantine.read()


def sensor_event_times(spark: SparkSession, tables: str) -> DataFrame:
    """The lenient event time of every sensor message with four or more fields."""
    return event_times(sensor_batch.topic_lines(spark, topic(tables, SENSOR_TOPIC)))


def sensor_event_times_strict(spark: SparkSession, tables: str) -> DataFrame:
    """The strict event time of every sensor message with four or more fields."""
    return event_times(sensor_batch.topic_lines(spark, topic(tables, SENSOR_TOPIC)), strict=True)


def numeric_sensor_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Readings whose value is a number in Java's double syntax."""
    return numeric_readings(parse_sensor_topic(spark, tables))


def integer_sensor_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Numeric readings with the value truncated to a 32-bit integer."""
    return readings_as_int(numeric_sensor_readings(spark, tables))


def average_sensor_topic(spark: SparkSession, tables: str, observation: Observation | None = None) -> DataFrame:
    """Per-sensor averages over the whole topic; the malformed count goes to ``observation``."""
    return sensor_batch.average_topic(spark, topic(tables, SENSOR_TOPIC), on_error="drop",
                                      observation=observation or Observation("sensor_lines"),
                                      report="malformed sensor topic lines skipped")


def summarize_sensor_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Malformed sensor messages per day of broker time and reason."""
    source = topic(tables, SENSOR_TOPIC)
    messages = read_topic(spark, source).select(
        *MESSAGE_ID, F.col("timestamp").alias("broker_time"), F.col("value").cast("string").alias("value")
    )
    return reject_summary(sensor_line_rejects(distinct_messages(messages, source)))


def sensor_reading_lateness(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor: readings, readings later than the 20-minute watermark, largest delay."""
    source = topic(tables, SENSOR_TOPIC)
    messages = read_topic(spark, source).select(
        *MESSAGE_ID, F.col("timestamp").alias("broker_time"), F.col("value").cast("string").alias("value")
    )
    return lateness(parse_sensor_lines(distinct_messages(messages, source), on_error="drop"))


def hourly_sensor_averages(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor and hour of event time: numeric readings and their truncated average."""
    readings = sensor_batch.topic_int_readings(spark, topic(tables, SENSOR_TOPIC), on_error="drop")
    return hourly_averages(readings.select("NS", "SensorID", "Value", "Timestamp"))


def sensor_state_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """The periods that each door or machine spent in one state, from sensors that never send numbers."""
    return timelines.state_intervals(timelines.state_readings(parse_sensor_topic(spark, tables)))


def sensor_silences(spark: SparkSession, tables: str, limit: dt.timedelta = dt.timedelta(hours=6)) -> DataFrame:
    """Stretches longer than ``limit`` in which a sensor sent nothing, up to the end of the topic."""
    source = topic(tables, SENSOR_TOPIC)
    messages = read_topic(spark, source).select(
        *MESSAGE_ID, F.col("timestamp").alias("broker_time"), F.col("value").cast("string").alias("value"))
    # Copies of a message change no gap, so they may stay.
    sent = parse_sensor_lines(spread_over_slots(messages), on_error="drop").filter("SensorID <> ''")
    return timelines.silences(sent, messages.agg(F.max("broker_time")).first()[0], limit)


def archive_sensor_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Archives the sensor topic by event day, each reading once, and reads the archive."""
    archive = ReadingArchive(spark, fresh_folder(spark, "sensor-archive"))
    sensor_jobs.archive_readings(spark, topic(tables, SENSOR_TOPIC), archive, fresh_folder(spark, "sensor-archive-checkpoint"),
                                 trigger=UNTIL_CAUGHT_UP, state_partitions=state_partitions(spark, tables, SENSOR_TOPIC))
    return archive.read()


# --- sensor streams ---------------------------------------------------------------------

def stream_sensor_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Runs the snapshot stream over the topic and returns its last snapshot."""
    snapshots_root = fresh_folder(spark, "sensor-snapshots")
    stamp = run_stamp()
    sensor_jobs.start_snapshot_stream(
        spark, topic(tables, SENSOR_TOPIC), snapshots_root, fresh_folder(spark, "sensor-snapshots-checkpoint"),
        stamp, trigger=UNTIL_CAUGHT_UP,
        state_partitions=state_partitions(spark, tables, SENSOR_TOPIC),
    )
    return sensor_jobs.last_snapshot(spark, snapshots_root, stamp)


def stream_sensor_averages_keyed(spark: SparkSession, tables: str) -> DataFrame:
    """Runs the update-mode stream into a keyed table and returns the table."""
    root = fresh_folder(spark, "sensor-averages")
    sensor_jobs.start_keyed_average_stream(
        spark, topic(tables, SENSOR_TOPIC), root, fresh_folder(spark, "sensor-averages-checkpoint"),
        trigger=UNTIL_CAUGHT_UP,
        state_partitions=state_partitions(spark, tables, SENSOR_TOPIC),
    )
    table = sensor_jobs.average_table(spark, root)
    if table.is_empty():  # no numeric readings
        return spark.createDataFrame([], sensor_jobs.AVERAGE_SCHEMA)
    return table.read()


def stream_hourly_sensor_averages(spark: SparkSession, tables: str) -> DataFrame:
    """Runs the hourly stream over the topic and returns every sensor's hours, late readings included."""
    root = fresh_folder(spark, "sensor-hours")
    sensor_jobs.start_hourly_average_stream(
        spark, topic(tables, SENSOR_TOPIC), root, fresh_folder(spark, "sensor-hours-checkpoint"),
        trigger=UNTIL_CAUGHT_UP,
        state_partitions=state_partitions(spark, tables, SENSOR_TOPIC),
    )
    return sensor_jobs.read_hourly_averages(spark, root)


def stream_sensor_averages_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Runs the CSV stream and reads back the folder of its last batch."""
    folder = fresh_folder(spark, "sensor-averages-csv")
    sensor_jobs.start_csv_average_stream(
        spark, topic(tables, SENSOR_TOPIC), folder, fresh_folder(spark, "sensor-averages-csv-checkpoint"),
        trigger=UNTIL_CAUGHT_UP,
        state_partitions=state_partitions(spark, tables, SENSOR_TOPIC),
    )
    return sensor_jobs.read_last_csv_batch(spark, folder)


# --- snapshot history -------------------------------------------------------------------

def latest_sensor_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Each sensor's most recently published value from the snapshot history."""
    return snapshots.latest_snapshot(table(spark, tables, "sensor_snapshots"))


def dedupe_sensor_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Stores the history without replayed copies as a new table version."""
    cleaned = VersionedTable(spark, fresh_folder(spark, "sensor-snapshots-clean"))
    cleaned.commit(snapshots.without_replays(table(spark, tables, "sensor_snapshots")))
    return cleaned.read()


def sensor_snapshot_per_run(spark: SparkSession, tables: str) -> DataFrame:
    """Each sensor's final published value per run, with the number of batches it appeared in."""
    return snapshots.final_per_run(table(spark, tables, "sensor_snapshots"))


# --- topics -----------------------------------------------------------------------------

def decode_topics(spark: SparkSession, tables: str, names: Sequence[str] = (SENSOR_TOPIC, LABEL_TOPIC)) -> DataFrame:
    """Topics read whole and decoded: text key and value, broker time in epoch seconds.

    ``names`` chooses the topics (both by default, as one subscription to several topics
    would deliver them); message identities stay unique because they include the topic.
    """
    sources = [topic(tables, name) for name in names]
    decoded_topics = [decode_snapshot(distinct_messages(read_topic(spark, s), s)) for s in sources]
    return reduce(DataFrame.unionByName, decoded_topics)


def replay_partition(spark: SparkSession, tables: str, partition: int = 0) -> DataFrame:
    """One partition of the label topic from its first offset, ranked by offset."""
    source = topic(tables, LABEL_TOPIC)
    messages = read_partition(spark, source, partition).select("partition", "offset", "key", "value", "topic")
    rows = decoded(distinct_messages(messages, source)).drop("topic")
    ranked = with_position(rows, ["offset"])
    return ranked.select(F.col("position").cast("long"), "partition", "offset", "key", "value")


def export_message_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Writes each label-topic message as a readable line to text files; returns the lines."""
    from millrace.functions.text import message_line

    source = topic(tables, LABEL_TOPIC)
    rows = decoded(distinct_messages(read_topic(spark, source).select(*MESSAGE_ID, "key", "value"), source))
    lines = rows.select(
        *MESSAGE_ID, message_line(F.col("topic"), F.col("partition"), F.col("offset"), F.col("key"), F.col("value")).alias("line")
    )
    return _export_lines(spark, lines, "message-lines")


def _export_lines(spark: SparkSession, lines: DataFrame, name: str) -> DataFrame:
    """Writes the ``line`` column as text files and returns the rows, computing them once.

    The rows are checkpointed to the shared folder first; the text export and the returned
    rows both read that copy.
    """
    kept = lines.checkpoint(eager=True)
    write_text_lines(kept, fresh_folder(spark, name))
    return kept


def console_label_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Prints the label topic batch by batch and returns every row it showed."""
    capture = fresh_folder(spark, "console-capture")
    topic_jobs.start_console_stream(
        spark, topic(tables, LABEL_TOPIC), fresh_folder(spark, "console-checkpoint"), capture, trigger=UNTIL_CAUGHT_UP,
        state_partitions=state_partitions(spark, tables, LABEL_TOPIC),
    )
    return spark.read.parquet(capture).drop("batch_id")


# --- counts -----------------------------------------------------------------------------

def label_values(spark: SparkSession, tables: str) -> DataFrame:
    """The distinct messages of the label topic with their decoded value."""
    source = topic(tables, LABEL_TOPIC)
    messages = read_topic(spark, source).select(*MESSAGE_ID, F.col("value").cast("string").alias("value"))
    return distinct_messages(messages, source)


def count_labels(spark: SparkSession, tables: str) -> DataFrame:
    """How many label messages equal each of the six animal labels, zeros included."""
    return counts.label_counts(label_values(spark, tables))


def count_labels_streaming(spark: SparkSession, tables: str) -> DataFrame:
    """Runs the label-count stream over the topic and returns the six counts it stored last."""
    root = fresh_folder(spark, "label-counts")
    topic_jobs.start_label_count_stream(
        spark, topic(tables, LABEL_TOPIC), root, fresh_folder(spark, "label-counts-checkpoint"), trigger=UNTIL_CAUGHT_UP,
        state_partitions=state_partitions(spark, tables, LABEL_TOPIC),
    )
    return VersionedTable(spark, root).read()


def tokenize_labels(spark: SparkSession, tables: str) -> DataFrame:
    """One row per lower-cased word of every label message, with its position."""
    return counts.tokenize(label_values(spark, tables))


def count_words(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts over all label messages, 'the' left out."""
    return counts.word_counts(label_values(spark, tables).select("value"))


def count_frequent_words(spark: SparkSession, tables: str) -> DataFrame:
    """Frequent-word estimates over the bounded topic (tree of Misra-Gries summaries)."""
    return counts.frequent_word_counts(label_values(spark, tables).select("value"))


def stream_frequent_words(spark: SparkSession, tables: str) -> DataFrame:
    """Frequent-word estimates kept as bounded streaming state; returns the estimates after the topic."""
    root = fresh_folder(spark, "frequent-words")
    topic_jobs.start_frequent_word_stream(
        spark, topic(tables, LABEL_TOPIC), root, fresh_folder(spark, "frequent-words-checkpoint"), trigger=UNTIL_CAUGHT_UP,
        state_partitions=state_partitions(spark, tables, LABEL_TOPIC),
    )
    return VersionedTable(spark, root).read()


def stream_word_counts_to_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Publishes changed word counts to an output topic; returns its last message per word."""
    from millrace.sinks.topics import TopicSink

    out = fresh_folder(spark, "word-count-topic")
    topic_jobs.start_word_count_topic_stream(
        spark, topic(tables, LABEL_TOPIC), TopicSink.landed(out, "wordcounts"),
        fresh_folder(spark, "word-count-topic-checkpoint"), trigger=UNTIL_CAUGHT_UP,
        state_partitions=state_partitions(spark, tables, LABEL_TOPIC),
    )
    return topic_jobs.latest_per_key(spark.read.parquet(out))


def stream_word_counts_to_view(spark: SparkSession, tables: str, view: str = "word_counts_live") -> DataFrame:
    """Runs the word-count stream behind a temporary view and queries the view."""
    topic_jobs.start_word_count_view_stream(
        spark, topic(tables, LABEL_TOPIC), view, fresh_folder(spark, "word-count-view"),
        fresh_folder(spark, "word-count-view-checkpoint"), trigger=UNTIL_CAUGHT_UP,
        state_partitions=state_partitions(spark, tables, LABEL_TOPIC),
    )
    return spark.sql(f"SELECT word, count FROM {view}")


def upsert_word_counts(spark: SparkSession, word_table: KeyedTable, tables: str) -> DataFrame:
    """Streams the label topic's word counts into ``word_table`` by word; returns the table."""
    topic_jobs.start_word_count_upsert_stream(
        spark, topic(tables, LABEL_TOPIC), word_table, fresh_folder(spark, "word-upsert-checkpoint"),
        trigger=UNTIL_CAUGHT_UP,
        state_partitions=state_partitions(spark, tables, LABEL_TOPIC),
    )
    return word_table.read()


# --- the word-count table ---------------------------------------------------------------

def scan_word_table(spark: SparkSession, tables: str) -> DataFrame:
    """The stored table through its source format, schema from the store."""
    return load_table(spark, "parquet", path=table_path(tables, "word_counts"))


def lookup_word_sql(spark: SparkSession, tables: str, word: str = "test", view: str = "wordcount") -> DataFrame:
    """Registers the word table as a view and selects one word with parameterized SQL."""
    register_table_view(spark, view, "parquet", path=table_path(tables, "word_counts"))
    return spark.sql(f"SELECT * FROM {view} WHERE word = :word", args={"word": word})


def word_counts_only(spark: SparkSession, tables: str) -> DataFrame:
    """The counts column of the word table, nothing else read."""
    return scan_word_table(spark, tables).select(F.col("counts").cast("int"))


def copy_word_table(spark: SparkSession, tables: str, target: str = "wordcountcopy") -> DataFrame:
    """Copies the word table to a new table (refusing an existing one) and reads the copy."""
    path = f"{fresh_folder(spark, 'tables')}/{target}"
    copy_table(scan_word_table(spark, tables), "parquet", path=path)
    return load_table(spark, "parquet", path=path)


def word_table_head(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """The first rows of the word table in word order, with positions."""
    return first_rows(scan_word_table(spark, tables).select("word", "counts"), ["word"], n)


# --- workers ----------------------------------------------------------------------------

def _workers(spark, tables):
    return table(spark, tables, "workers").select(*workers.WORKER_COLUMNS)


def _changes(spark, tables):
    return table(spark, tables, "worker_changes")


def _store_version(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    stored = VersionedTable(spark, fresh_folder(spark, name))
    stored.commit(df)
    return stored.read()


def insert_workers(spark: SparkSession, tables: str) -> DataFrame:
    """Adds accepted inserts of the change set; stores rejects and the new table version."""
    table_next, rejects = workers.insert_rows(_workers(spark, tables), _changes(spark, tables))
    _store_version(spark, "worker-insert-rejects", rejects)
    return _store_version(spark, "workers", table_next)


def update_workers(spark: SparkSession, tables: str) -> DataFrame:
    """Applies updates of keys named once; stores rejected keys and the new table version."""
    table_next, rejects = workers.update_rows(_workers(spark, tables), _changes(spark, tables))
    _store_version(spark, "worker-update-rejects", rejects)
    return _store_version(spark, "workers", table_next)


def delete_workers(spark: SparkSession, tables: str) -> DataFrame:
    """Removes workers named by delete rows; stores the new table version."""
    return _store_version(spark, "workers", workers.delete_rows(_workers(spark, tables), _changes(spark, tables)))


def apply_worker_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Applies the whole change log in order; stores rejects and the new table version."""
    table_next, rejects = workers.apply_change_log(_workers(spark, tables), _changes(spark, tables), materialize=True)
    _store_version(spark, "worker-change-rejects", rejects)
    return _store_version(spark, "workers", table_next)


def worker_change_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """The changes of the log that cannot be applied, with the reason."""
    return workers.apply_change_log(_workers(spark, tables), _changes(spark, tables))[1]


def worker_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of each worker over the change log, with the interval in which it was current."""
    return workers.version_history(_workers(spark, tables), _changes(spark, tables))


def load_worker_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Corrects and adds workers from their documents; stores rejected documents and the new table version."""
    files = table(spark, tables, "worker_files")
    table_next, rejects = workers.load_documents(_workers(spark, tables), documents.read_worker_documents(files))
    _store_version(spark, "worker-document-load-rejects", rejects.unionByName(documents.worker_document_rejects(files)))
    return _store_version(spark, "workers", table_next)


def find_workers_by_changed_keys(spark: SparkSession, tables: str) -> DataFrame:
    """The workers whose key appears anywhere in the change log."""
    return workers.find_by_keys(_workers(spark, tables), _changes(spark, tables))


def find_workers_by_last_name(spark: SparkSession, tables: str, name: str = "Morvek") -> DataFrame:
    """Workers whose last name equals the given name exactly."""
    return workers.find_by_value(_workers(spark, tables), "LastName", name)


def find_workers_by_last_name_ignore_case(spark: SparkSession, tables: str, name: str = "Morvek") -> DataFrame:
    """Workers whose last name equals the given name, ignoring case."""
    return workers.find_by_value_ignore_case(_workers(spark, tables), "LastName", name)


def search_workers(spark: SparkSession, tables: str, pattern: str = "brand%") -> DataFrame:
    """Workers whose last name matches a LIKE pattern, ignoring case, ranked by last name."""
    found = workers.find_by_pattern(_workers(spark, tables), pattern)
    return found.select(F.col("position").cast("int"), *workers.WORKER_COLUMNS)


def list_workers(spark: SparkSession, tables: str) -> DataFrame:
    """All workers with their position in key order."""
    return workers.list_ordered(_workers(spark, tables))


def first_workers(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """The first workers in key order, with positions."""
    return workers.head(_workers(spark, tables), n)


def worker_full_names(spark: SparkSession, tables: str) -> DataFrame:
    """Each worker's full name."""
    return workers.with_full_name(_workers(spark, tables))


def export_worker_lines(spark: SparkSession, tables: str, spaced: bool = True) -> DataFrame:
    """Writes workers as pipe-separated text lines and returns the lines."""
    return _export_lines(spark, workers.record_lines(_workers(spark, tables), spaced), "worker-lines")


def worker_records(spark: SparkSession, tables: str) -> DataFrame:
    """The worker table bound by position to the typed record, missing department as 0."""
    return workers.as_records(table(spark, tables, "workers"))


def scan_workers(spark: SparkSession, tables: str) -> DataFrame:
    """Every row of the worker table."""
    return _workers(spark, tables)


# --- documents --------------------------------------------------------------------------

def read_worker_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Typed rows of the valid worker documents; invalid ones are stored aside."""
    files = table(spark, tables, "worker_files")
    _store_version(spark, "worker-document-rejects", documents.worker_document_rejects(files))
    return documents.read_worker_documents(files)


def worker_document_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Stores and returns the worker documents that are not valid, with the reason."""
    return _store_version(spark, "worker-document-rejects",
                          documents.worker_document_rejects(table(spark, tables, "worker_files")))


def rename_worker_documents(spark: SparkSession, tables: str, first_name: str = "Test") -> DataFrame:
    """Valid worker documents with a new first name, written to a folder and returned."""
    edited = documents.with_first_name(documents.read_worker_documents(table(spark, tables, "worker_files")), first_name)
    kept = edited.checkpoint(eager=True)
    write_text_lines(kept.select(F.col("json").alias("line")), fresh_folder(spark, "worker-documents"))
    return kept


def workers_as_json(spark: SparkSession, tables: str) -> DataFrame:
    """Each worker as a compact JSON document."""
    return documents.workers_as_json(_workers(spark, tables))


def workers_as_pretty_json(spark: SparkSession, tables: str) -> DataFrame:
    """Each worker as an indented JSON document."""
    return documents.workers_as_json(_workers(spark, tables), pretty=True)


def write_worker_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Writes workers as JSON Lines to a new folder and reads them back."""
    folder = fresh_folder(spark, "worker-json")
    write_json_lines(documents.workers_as_document_rows(_workers(spark, tables)), folder)
    return spark.read.schema("_id string, FirstName string, LastName string").json(folder)


def read_project_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Typed rows of the valid project documents; invalid ones are stored aside."""
    files = table(spark, tables, "project_files")
    _store_version(spark, "project-document-rejects", documents.project_document_rejects(files))
    return documents.read_project_documents(files)


def flatten_project_workers(spark: SparkSession, tables: str) -> DataFrame:
    """One row per listed project worker, projects without workers kept."""
    return documents.project_workers(documents.read_project_documents(table(spark, tables, "project_files")))


# --- rejects of all jobs -------------------------------------------------------------------

def report_intake(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Stores what every source had to be set aside under ``root``, and counts it by source and reason.

    Without a ``root`` the rejects go to a new folder; with one, to the same places on every run.
    """
    source = topic(tables, SENSOR_TOPIC)
    changes, worker_files, project_files = (table(spark, tables, n) for n in ("worker_changes", "worker_files", "project_files"))
    return report_rejects(spark, root or fresh_folder(spark, "rejects"), [
        Intake(SENSOR_TOPIC, distinct_messages(read_topic(spark, source).select(*MESSAGE_ID), source),
               sensor_batch.topic_rejects(spark, source), ("null_value", "bad_shape", "bad_time")),
        Intake("worker_changes", changes, workers.apply_change_log(_workers(spark, tables), changes)[1],
               (workers.KEY_EXISTS, workers.UNKNOWN_KEY)),
        Intake("worker_files", worker_files, documents.worker_document_rejects(worker_files),
               (documents.MALFORMED, documents.UNKNOWN_FIELD)),
        Intake("project_files", project_files, documents.project_document_rejects(project_files), ("invalid",)),
    ])
