"""Reference SQL (DuckDB dialect) for the jobs in :mod:`millrace.plans.jobs`.

Each statement states, independently of the Spark code, what a job returns. The tables are
views under their own names; timestamps are read in UTC. Tests run both and compare.
"""

# Messages of the sensor topic, one per (topic, partition, offset), value decoded.
_SENSOR_MESSAGES = """
    m AS (SELECT DISTINCT topic, "partition", "offset", decode(value) AS line FROM sensor_topic),
    f AS (SELECT *, CASE WHEN line IS NULL THEN NULL
                         WHEN regexp_replace(line, ';+$', '') = '' AND line <> '' THEN []::VARCHAR[]
                         ELSE string_split(regexp_replace(line, ';+$', ''), ';') END AS fields
          FROM m),
    t AS (SELECT *, len(fields) AS n, fields[4] AS tt FROM f)"""

_TIME_PATTERN = r"^[ \t\n\x0B\f\r]*(\d{1,4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})\.(\d{1,9})"


def _lenient(text: str) -> str:
    p = _TIME_PATTERN

    def part(i: int, ty: str = "BIGINT") -> str:
        return f"CAST(regexp_extract({text}, '{p}', {i}) AS {ty})"

    return (
        f"CASE WHEN regexp_matches({text}, '{p}') THEN "
        f"make_timestamp({part(1)}, 1, 1, 0, 0, 0) + to_months({part(2, 'INT')} - 1) + to_days({part(3)} - 1) "
        f"+ to_hours({part(4)}) + to_minutes({part(5)}) + to_seconds({part(6)}) + to_milliseconds({part(7)}) END"
    )


_PARSED = f"""
    p AS (SELECT topic, "partition", "offset", line, fields, n, tt, {_lenient('tt')} AS et FROM t),
    r AS (SELECT *, CASE WHEN line IS NULL THEN 'null_value'
                         WHEN n = 0 OR n = 3 THEN 'bad_shape'
                         WHEN n >= 4 AND et IS NULL THEN 'bad_time' END AS reason FROM p),
    readings AS (
        SELECT topic, "partition", "offset", fields[1] AS NS,
               CASE WHEN n = 1 THEN '' ELSE fields[2] END AS SensorID,
               CASE WHEN n < 3 THEN '' ELSE fields[3] END AS Value,
               CASE WHEN n < 3 THEN TIMESTAMP '1970-01-01 00:00:00' ELSE et END AS Timestamp
        FROM r WHERE reason IS NULL)"""

_NUMERIC = (
    r"^[\x00-\x20]*[+-]?(NaN|Infinity|((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    r"|0[xX]([0-9A-Fa-f]+\.?[0-9A-Fa-f]*|\.[0-9A-Fa-f]+)[pP][+-]?\d+)[fFdD]?)[\x00-\x20]*$"
)

_NUMERIC_READINGS = f"""
    numeric AS (SELECT * FROM readings WHERE regexp_matches(Value, '{_NUMERIC}')),
    ints AS (SELECT topic, "partition", "offset", NS, SensorID,
                    CASE WHEN regexp_matches(Value, '^[+-]?\\d+(\\.\\d*)?$') THEN TRY_CAST(split_part(Value, '.', 1) AS INTEGER)
                         WHEN regexp_matches(Value, '^[+-]?\\.\\d+$') THEN 0 END AS Value,
                    Timestamp
             FROM numeric)"""

PARSED_SENSOR_READINGS_SQL = f"WITH {_SENSOR_MESSAGES}, {_PARSED} SELECT * FROM readings"

MALFORMED_SENSOR_LINES_SQL = f"""WITH {_SENSOR_MESSAGES}, {_PARSED}
SELECT topic, "partition", "offset", line AS value, reason FROM r WHERE reason IS NOT NULL"""

LENIENT_EVENT_TIMES_SQL = f"""WITH {_SENSOR_MESSAGES}
SELECT topic, "partition", "offset", tt AS time_text, {_lenient('tt')} AS event_time FROM t WHERE n >= 4"""

STRICT_EVENT_TIMES_SQL = f"""WITH {_SENSOR_MESSAGES}
SELECT topic, "partition", "offset", tt AS time_text,
       CASE WHEN regexp_matches(tt, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}$')
            THEN TRY_STRPTIME(tt, '%Y-%m-%d %H:%M:%S.%g') END AS event_time
FROM t WHERE n >= 4"""

NUMERIC_SENSOR_READINGS_SQL = f"WITH {_SENSOR_MESSAGES}, {_PARSED}, {_NUMERIC_READINGS} SELECT * FROM numeric"

INTEGER_SENSOR_READINGS_SQL = f"WITH {_SENSOR_MESSAGES}, {_PARSED}, {_NUMERIC_READINGS} SELECT * FROM ints"

SENSOR_AVERAGES_SQL = f"""WITH {_SENSOR_MESSAGES}, {_PARSED}, {_NUMERIC_READINGS}
SELECT NS, SensorID, avg(Value) AS AvgValue FROM ints GROUP BY NS, SensorID"""

LATEST_SENSOR_SNAPSHOT_SQL = """
SELECT DISTINCT NS, SensorID, Value, Timestamp, batch_id FROM (
  SELECT *, max(Timestamp) OVER (PARTITION BY NS, SensorID) AS mt FROM sensor_snapshots)
WHERE Timestamp = mt
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY NS, SensorID)"""

SENSOR_SNAPSHOTS_WITHOUT_REPLAYS_SQL = "SELECT DISTINCT NS, SensorID, Value, Timestamp, batch_id FROM sensor_snapshots"

SENSOR_SNAPSHOT_PER_RUN_SQL = """
WITH g AS (SELECT Timestamp, NS, SensorID, max(batch_id) AS batch_id, count(DISTINCT batch_id) AS batches
           FROM sensor_snapshots GROUP BY Timestamp, NS, SensorID)
SELECT DISTINCT g.Timestamp, g.NS, g.SensorID, s.Value, g.batch_id, g.batches
FROM g JOIN sensor_snapshots s USING (Timestamp, NS, SensorID, batch_id)"""

DECODED_TOPICS_SQL = """
SELECT DISTINCT topic, "partition", "offset", decode(key) AS key, decode(value) AS value,
       CAST(floor(epoch_us(timestamp) / 1000000) AS BIGINT) AS ts_seconds
FROM (SELECT * FROM sensor_topic UNION ALL SELECT * FROM label_topic)"""

_LABEL_MESSAGES = """m AS (SELECT DISTINCT topic, "partition", "offset", decode(key) AS key, decode(value) AS value,
                            timestamp FROM label_topic)"""

LABEL_TOPIC_MESSAGES_SQL = f"WITH {_LABEL_MESSAGES} SELECT * FROM m"

LABEL_TOPIC_VALUES_SQL = f'WITH {_LABEL_MESSAGES} SELECT topic, "partition", "offset", value FROM m'

PARTITION_REPLAY_SQL = f"""WITH {_LABEL_MESSAGES}
SELECT row_number() OVER (ORDER BY "offset") AS position, "partition", "offset", key, value
FROM m WHERE "partition" = 0"""

MESSAGE_LINES_SQL = f"""WITH {_LABEL_MESSAGES}
SELECT topic, "partition", "offset",
       topic || ' [' || "partition" || '] offset=' || "offset" || ', key=' || coalesce(key, 'null')
       || ', value="' || coalesce(value, 'null') || '"' AS line
FROM m"""

LABEL_COUNTS_SQL = f"""WITH {_LABEL_MESSAGES},
labels(position, label) AS (VALUES (1, 'Snake'), (2, 'Ape'), (3, 'Lion'), (4, 'Spider'), (5, 'Whale'), (6, 'Tiger'))
SELECT position, label, (SELECT count(*) FROM m WHERE m.value = labels.label) AS count FROM labels"""

_TOKENS = f"""{_LABEL_MESSAGES},
    tk AS (SELECT topic, "partition", "offset",
                  list_filter(string_split_regex(lower(value), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS toks
           FROM m WHERE value IS NOT NULL)"""

LABEL_TOKENS_SQL = f"""WITH {_TOKENS}
SELECT topic, "partition", "offset", CAST(generate_subscripts(toks, 1) AS INTEGER) AS position, unnest(toks) AS token FROM tk"""

WORD_COUNTS_SQL = f"""WITH {_TOKENS}
SELECT word, count(*) AS count FROM (SELECT unnest(toks) AS word FROM tk) WHERE word <> 'the' GROUP BY word"""

WORD_COUNTS_AS_MESSAGES_SQL = f"""WITH {_TOKENS}
SELECT word AS key, CAST(count(*) AS VARCHAR) AS value FROM (SELECT unnest(toks) AS word FROM tk)
WHERE word <> 'the' GROUP BY word"""

UPSERTED_WORD_TABLE_SQL = f"""WITH {_TOKENS},
    wc AS (SELECT word, CAST(count(*) AS INTEGER) AS counts FROM (SELECT unnest(toks) AS word FROM tk)
           WHERE word <> 'the' GROUP BY word)
SELECT * FROM wc UNION ALL SELECT word, counts FROM word_counts WHERE word NOT IN (SELECT word FROM wc)"""

WORD_TABLE_SQL = "SELECT word, counts FROM word_counts"
WORD_LOOKUP_SQL = "SELECT word, counts FROM word_counts WHERE word = 'test'"
WORD_COUNTS_COLUMN_SQL = "SELECT counts FROM word_counts"
WORD_TABLE_HEAD_SQL = "SELECT CAST(row_number() OVER (ORDER BY word) AS INTEGER) AS position, word, counts FROM word_counts ORDER BY word LIMIT 20"

WORKERS_SQL = "SELECT ID, FirstName, LastName, Dep FROM workers"
WORKERS_BY_CHANGED_KEYS_SQL = "SELECT * FROM workers WHERE ID IN (SELECT ID FROM worker_changes)"
WORKERS_BY_LAST_NAME_SQL = "SELECT * FROM workers WHERE LastName = 'Morvek'"
WORKERS_BY_LAST_NAME_IGNORE_CASE_SQL = "SELECT * FROM workers WHERE lower(LastName) = lower('Morvek')"
WORKERS_BY_PATTERN_SQL = """
SELECT CAST(row_number() OVER (ORDER BY LastName, ID) AS INTEGER) AS position, ID, FirstName, LastName, Dep
FROM workers WHERE upper(LastName) LIKE upper('brand%') ESCAPE '\\'"""
WORKERS_ORDERED_SQL = "SELECT row_number() OVER (ORDER BY ID) AS position, ID, FirstName, LastName, Dep FROM workers"
WORKERS_HEAD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ID) AS INTEGER) AS position, ID, FirstName, LastName, Dep
FROM workers ORDER BY ID LIMIT 20"""
WORKER_FULL_NAMES_SQL = "SELECT ID, coalesce(FirstName, 'null') || ' ' || coalesce(LastName, 'null') AS full_name FROM workers"
WORKER_LINES_SQL = """
SELECT ID, ID || ' | ' || coalesce(FirstName, 'null') || ' | ' || coalesce(LastName, 'null') || ' | '
       || coalesce(CAST(Dep AS VARCHAR), 'null') AS line FROM workers"""
WORKER_RECORDS_SQL = "SELECT ID AS id, FirstName AS firstName, LastName AS lastName, coalesce(Dep, 0) AS department FROM workers"
WORKER_DOCUMENT_ROWS_SQL = "SELECT ID AS _id, FirstName, LastName FROM workers"

WORKERS_AFTER_DELETES_SQL = """
SELECT * FROM workers WHERE ID NOT IN (SELECT ID FROM worker_changes WHERE op = 'delete')"""
WORKERS_AFTER_INSERTS_SQL = """
WITH ins AS (SELECT * FROM worker_changes WHERE op = 'insert'),
ok AS (SELECT * FROM ins WHERE ID NOT IN (SELECT ID FROM workers)
       AND ID IN (SELECT ID FROM ins GROUP BY ID HAVING count(*) = 1))
SELECT ID, FirstName, LastName, Dep FROM workers UNION ALL SELECT ID, FirstName, LastName, Dep FROM ok"""
WORKERS_AFTER_UPDATES_SQL = """
WITH upd AS (SELECT * FROM worker_changes WHERE op = 'update'),
one AS (SELECT * FROM upd WHERE ID IN (SELECT ID FROM upd GROUP BY ID HAVING count(*) = 1))
SELECT w.ID, CASE WHEN one.ID IS NULL THEN w.FirstName ELSE one.FirstName END AS FirstName,
       CASE WHEN one.ID IS NULL THEN w.LastName ELSE one.LastName END AS LastName,
       CASE WHEN one.ID IS NULL THEN w.Dep ELSE one.Dep END AS Dep
FROM workers w LEFT JOIN one ON w.ID = one.ID"""

_WORKER_DOCS = """
v AS (SELECT path, CASE WHEN json_valid(content) THEN content END AS doc FROM worker_files),
d AS (SELECT path, doc, coalesce(json_type(doc) = 'OBJECT', false) AS parses FROM v),
c AS (SELECT *, CASE WHEN NOT parses THEN 'malformed'
                     WHEN coalesce(json_type(doc, '$._id'), 'NULL') NOT IN ('VARCHAR', 'NULL')
                       OR coalesce(json_type(doc, '$.FirstName'), 'NULL') NOT IN ('VARCHAR', 'NULL')
                       OR coalesce(json_type(doc, '$.LastName'), 'NULL') NOT IN ('VARCHAR', 'NULL') THEN 'malformed'
                     WHEN len(list_filter(json_keys(doc), lambda k: k NOT IN ('_id', 'FirstName', 'LastName'))) > 0
                       THEN 'unknown_field' END AS reason
      FROM d)"""

WORKER_DOCUMENTS_SQL = f"""WITH {_WORKER_DOCS}
SELECT path, doc->>'$._id' AS id, doc->>'$.FirstName' AS firstName, doc->>'$.LastName' AS lastName
FROM c WHERE reason IS NULL"""

WORKER_DOCUMENT_REJECTS_SQL = f"WITH {_WORKER_DOCS} SELECT path, reason FROM c WHERE reason IS NOT NULL"

WORKERS_AFTER_DOCUMENTS_SQL = f"""WITH {_WORKER_DOCS},
    n AS (SELECT doc->>'$._id' AS ID, doc->>'$.FirstName' AS f, doc->>'$.LastName' AS l FROM c WHERE reason IS NULL),
    a AS (SELECT ID, any_value(f) AS f, any_value(l) AS l FROM n WHERE ID IS NOT NULL GROUP BY ID HAVING count(*) = 1)
SELECT ID, f AS FirstName, l AS LastName, Dep FROM a LEFT JOIN workers USING (ID)
UNION ALL SELECT ID, FirstName, LastName, Dep FROM workers WHERE ID NOT IN (SELECT ID FROM a)"""

WORKER_HISTORY_SQL = """WITH
    c AS (SELECT *, last_value(CASE WHEN op <> 'update' THEN op END IGNORE NULLS) OVER (
                 PARTITION BY ID ORDER BY changed_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
          FROM worker_changes),
    a AS (SELECT * FROM c WHERE coalesce(before = 'insert', ID IN (SELECT ID FROM workers)) <> (op = 'insert')),
    s AS (SELECT ID, FirstName, LastName, Dep, changed_at, change_id, op FROM a
          UNION ALL SELECT ID, FirstName, LastName, Dep, NULL, NULL, 'original' FROM workers),
    n AS (SELECT *, lead(changed_at) OVER w AS valid_to, count(*) FILTER (WHERE op <> 'delete') OVER w AS version FROM s
          WINDOW w AS (PARTITION BY ID ORDER BY changed_at NULLS FIRST, change_id ROWS UNBOUNDED PRECEDING))
SELECT ID, version, FirstName, LastName, Dep, changed_at AS valid_from, valid_to, change_id FROM n WHERE op <> 'delete'"""

SENSOR_REJECTS_PER_DAY_SQL = f"""WITH
    m AS (SELECT DISTINCT topic, "partition", "offset", timestamp, decode(value) AS line FROM sensor_topic),
    f AS (SELECT *, CASE WHEN line IS NULL THEN NULL
                         WHEN regexp_replace(line, ';+$', '') = '' AND line <> '' THEN []::VARCHAR[]
                         ELSE string_split(regexp_replace(line, ';+$', ''), ';') END AS fields
          FROM m),
    t AS (SELECT *, len(fields) AS n, fields[4] AS tt FROM f),
    r AS (SELECT *, CASE WHEN line IS NULL THEN 'null_value'
                         WHEN n = 0 OR n = 3 THEN 'bad_shape'
                         WHEN n >= 4 AND ({_lenient('tt')}) IS NULL THEN 'bad_time' END AS reason FROM t)
SELECT CAST(timestamp AS DATE) AS day, reason, count(*) AS messages FROM r WHERE reason IS NOT NULL GROUP BY 1, 2"""

SENSOR_LATENESS_SQL = f"""WITH {_SENSOR_MESSAGES}, {_PARSED},
    b AS (SELECT DISTINCT topic, "partition", "offset", timestamp AS broker_time FROM sensor_topic),
    d AS (SELECT NS, SensorID, (epoch_us(broker_time) - epoch_us(Timestamp)) / 1000000.0 AS delay
          FROM readings JOIN b USING (topic, "partition", "offset")
          WHERE Timestamp <> TIMESTAMP '1970-01-01 00:00:00')
SELECT NS, SensorID, count(*) AS readings, count(*) FILTER (WHERE delay > 1200) AS late_readings,
       max(delay) AS max_delay_seconds
FROM d GROUP BY NS, SensorID"""

HOURLY_SENSOR_AVERAGES_SQL = f"""WITH {_SENSOR_MESSAGES}, {_PARSED}, {_NUMERIC_READINGS}
SELECT NS, SensorID, date_trunc('hour', Timestamp) AS window_start, count(*) AS readings, avg(Value) AS AvgValue
FROM ints GROUP BY NS, SensorID, date_trunc('hour', Timestamp)"""

HOURLY_SENSOR_AVERAGES_WITH_LATE_SQL = f"""WITH {_SENSOR_MESSAGES}, {_PARSED}, {_NUMERIC_READINGS},
    b AS (SELECT DISTINCT topic, "partition", "offset", timestamp AS broker_time FROM sensor_topic),
    h AS (SELECT *, date_trunc('hour', Timestamp) AS hour FROM ints JOIN b USING (topic, "partition", "offset"))
SELECT NS, SensorID, hour, count(*) AS readings,
       count(*) FILTER (WHERE broker_time > hour + INTERVAL 80 MINUTE) AS late_readings, avg(Value) AS AvgValue
FROM h GROUP BY NS, SensorID, hour"""

SENSOR_STATE_INTERVALS_SQL = f"""WITH {_SENSOR_MESSAGES}, {_PARSED},
    s AS (SELECT * FROM readings WHERE Value <> '' AND (NS, SensorID) NOT IN
            (SELECT (NS, SensorID) FROM readings WHERE regexp_matches(Value, '{_NUMERIC}'))),
    c AS (SELECT *, Value IS DISTINCT FROM lag(Value) OVER o AS changed FROM s
          WINDOW o AS (PARTITION BY NS, SensorID ORDER BY Timestamp, topic, "partition", "offset")),
    q AS (SELECT *, sum(changed::INT) OVER (PARTITION BY NS, SensorID ORDER BY Timestamp, topic, "partition", "offset") AS position FROM c),
    i AS (SELECT NS, SensorID, position, min(Value) AS state, min(Timestamp) AS start_time, count(*) AS readings
          FROM q GROUP BY NS, SensorID, position)
SELECT NS, SensorID, CAST(position AS BIGINT) AS position, state, start_time,
       lead(start_time) OVER (PARTITION BY NS, SensorID ORDER BY position) AS end_time, readings FROM i"""

SENSOR_SILENCES_SQL = f"""WITH {_SENSOR_MESSAGES}, {_PARSED},
    b AS (SELECT DISTINCT topic, "partition", "offset", timestamp AS broker_time FROM sensor_topic),
    g AS (SELECT NS, SensorID, broker_time AS silent_from,
                 lead(broker_time) OVER (PARTITION BY NS, SensorID ORDER BY broker_time) AS silent_to
          FROM readings JOIN b USING (topic, "partition", "offset") WHERE SensorID <> ''),
    l AS (SELECT *, epoch_us(coalesce(silent_to, (SELECT max(timestamp) FROM sensor_topic))) - epoch_us(silent_from) AS us FROM g)
SELECT NS, SensorID, silent_from, silent_to, us // 1000000 AS seconds FROM l WHERE us > 21600000000"""

SENSOR_READING_ARCHIVE_SQL = f"""WITH {_SENSOR_MESSAGES}, {_PARSED},
    b AS (SELECT DISTINCT topic, "partition", "offset", timestamp AS broker_time FROM sensor_topic),
    w AS (SELECT d.*, broker_time, line FROM readings d JOIN r USING (topic, "partition", "offset")
          JOIN b USING (topic, "partition", "offset") WHERE n >= 4),
    k AS (SELECT *, row_number() OVER (PARTITION BY line ORDER BY broker_time, topic, "partition", "offset") AS k,
                 count(*) OVER (PARTITION BY line) AS sends FROM w)
SELECT topic, "partition", "offset", NS, SensorID, Value, Timestamp, CAST(Timestamp AS DATE) AS event_day, sends
FROM k WHERE k = 1"""
