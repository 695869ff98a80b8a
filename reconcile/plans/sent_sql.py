"""Reference SQL for the sent jobs, as plain SQL over the extract tables.

Each constant states in standard SQL what the job of the same name in
:mod:`reconcile.plans.sent` returns, over views named ``sent_origin`` and
``sent_staging``.  Tests run them in DuckDB and compare.  They pair rows
with a plain join, which is fine for checking small data but is not how
the jobs run.
"""

# Send key parts and compared columns of the sent extracts, in table order.
KEY = ["SubscriberKey", "BatchID", "JobID"]
COMPARED = [
    "AccountID",
    "OYBAccountID",
    "ListID",
    "SubscriberID",
    "EmailAddress",
    "EventDate",
    "Domain",
    "TriggererSendDefinitionObjectID",
    "TriggeredSendCustomerKey",
]
ORIGIN_COLUMNS = [
    "SubscriberKey", "AccountID", "OYBAccountID", "JobID", "ListID", "BatchID", "SubscriberID",
    "EmailAddress", "EventDate", "Domain", "TriggererSendDefinitionObjectID", "TriggeredSendCustomerKey",
]

_ON = " AND ".join(f"o.{k} = s.{k}" for k in KEY)
_PAIRS = f"FROM sent_origin o JOIN sent_staging s ON {_ON}"
_KEYS_O = ", ".join(f"o.{k} AS {k}" for k in KEY)
_LEFT = ", ".join(f"o.{c} AS left_{c}" for c in COMPARED)
_RIGHT = ", ".join(f"s.{c} AS right_{c}" for c in COMPARED)
_FLAGS = ", ".join(f"CASE WHEN o.{c} IS NOT DISTINCT FROM s.{c} THEN 0 ELSE 1 END AS {c}_diff" for c in COMPARED)
_ANY = " OR ".join(f"o.{c} IS DISTINCT FROM s.{c}" for c in COMPARED)
_KEY_PRESENT = " AND ".join(f"{k} IS NOT NULL" for k in KEY)


def _report_rows() -> str:
    rows = [
        "SELECT 1 AS position, 'rows' AS section, 'left_rows' AS metric, (SELECT count(*) FROM sent_origin) AS value",
        "SELECT 2, 'rows', 'right_rows', (SELECT count(*) FROM sent_staging)",
        f"SELECT 3, 'rows', 'matched_pairs', (SELECT count(*) {_PAIRS})",
    ]
    for j, c in enumerate(COMPARED):
        rows.append(
            f"SELECT {4 + j}, 'diffs', '{c}', "
            f"(SELECT coalesce(sum(CASE WHEN o.{c} IS DISTINCT FROM s.{c} THEN 1 ELSE 0 END), 0) {_PAIRS})"
        )
    body = "\nUNION ALL ".join(rows)
    return f"SELECT CAST(position AS INTEGER) AS position, section, metric, CAST(value AS BIGINT) AS value FROM (\n{body}\n)"


SENT_RECONCILE_REPORT = _report_rows()

SENT_MATCHED_ROWS = f"SELECT {_KEYS_O}, {_LEFT}, {_RIGHT} {_PAIRS}"

SENT_MATCHED_ROWS_DISTINCT = (
    "WITH o AS (SELECT DISTINCT * FROM sent_origin), s AS (SELECT DISTINCT * FROM sent_staging) "
    f"SELECT {_KEYS_O}, {_LEFT}, {_RIGHT} FROM o JOIN s ON {_ON}"
)

SENT_ROW_DIFF_FLAGS = f"SELECT {_KEYS_O}, {_FLAGS} {_PAIRS}"

SENT_SIDE_BY_SIDE = f"SELECT {_KEYS_O}, {_LEFT}, {_RIGHT}, {_FLAGS} {_PAIRS}"

SENT_COLUMN_COMPARE = "\nUNION ALL ".join(
    f"SELECT {_KEYS_O}, '{c}' AS column_name, o.{c} AS left_value, s.{c} AS right_value, "
    f"CASE WHEN o.{c} IS NOT DISTINCT FROM s.{c} THEN 0 ELSE 1 END AS is_diff {_PAIRS}"
    for c in COMPARED
)

SENT_DIFF_EXPORT = "\nUNION ALL ".join(
    f"SELECT {_KEYS_O}, '{c}' AS column_name, o.{c} AS left_value, s.{c} AS right_value "
    f"{_PAIRS} WHERE o.{c} IS DISTINCT FROM s.{c}"
    for c in COMPARED
)

SENT_LABELED_DIFFS = (
    f"SELECT {_KEYS_O}, o.EventDate AS left_EventDate, s.EventDate AS right_EventDate "
    f"{_PAIRS} WHERE o.EventDate IS DISTINCT FROM s.EventDate"
)

SENT_KEY_LOOKUP = f"SELECT {_KEYS_O}, {_LEFT}, {_RIGHT} {_PAIRS} WHERE o.SubscriberKey = '63CBE1E459320DD7F85507DA4C69F9D2'"

SENT_RIGHT_ONLY_ROWS = (
    "SELECT * FROM sent_staging s WHERE NOT EXISTS ("
    f"SELECT 1 FROM sent_origin o WHERE {_ON})"
)

SENT_LEFT_ONLY_ROWS = (
    "SELECT * FROM sent_origin o WHERE NOT EXISTS ("
    f"SELECT 1 FROM sent_staging s WHERE {_ON})"
)

SENT_PRESENCE_AUDIT = (
    f"SELECT 'left' AS side, {', '.join('o.' + c for c in ORIGIN_COLUMNS)} FROM sent_origin o "
    f"WHERE NOT EXISTS (SELECT 1 FROM sent_staging s WHERE {_ON}) "
    f"UNION ALL SELECT 'right', {', '.join('s.' + c for c in ORIGIN_COLUMNS)} FROM sent_staging s "
    f"WHERE NOT EXISTS (SELECT 1 FROM sent_origin o WHERE {_ON})"
)

SENT_UNMATCHED_KEYS = (
    "SELECT DISTINCT SubscriberKey, BatchID, JobID FROM ("
    f"SELECT o.SubscriberKey, o.BatchID, o.JobID FROM sent_origin o WHERE NOT EXISTS (SELECT 1 FROM sent_staging s WHERE {_ON}) "
    f"UNION ALL SELECT s.SubscriberKey, s.BatchID, s.JobID FROM sent_staging s WHERE NOT EXISTS (SELECT 1 FROM sent_origin o WHERE {_ON}))"
)

SENT_DIFF_COUNTS_BY_KEY = (
    f"SELECT {_KEYS_O}, "
    + ", ".join(f"CAST(sum(CASE WHEN o.{c} IS DISTINCT FROM s.{c} THEN 1 ELSE 0 END) AS BIGINT) AS {c}_diff" for c in COMPARED)
    + f" {_PAIRS} GROUP BY o.SubscriberKey, o.BatchID, o.JobID"
)

SENT_CHANGED_COLUMNS = (
    "SELECT column_name, diff_count FROM ("
    + "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(sum(CASE WHEN o.{c} IS DISTINCT FROM s.{c} THEN 1 ELSE 0 END) AS BIGINT) AS diff_count {_PAIRS}"
        for c in COMPARED
    )
    + ") WHERE diff_count > 0"
)

SENT_CHANGED_KEYS = f"SELECT DISTINCT {_KEYS_O} {_PAIRS} WHERE {_ANY}"

SENT_CLEAN_KEYS = (
    f"SELECT {_KEYS_O} {_PAIRS} GROUP BY o.SubscriberKey, o.BatchID, o.JobID "
    f"HAVING sum(CASE WHEN {_ANY} THEN 1 ELSE 0 END) = 0"
)

SENT_ORIGIN_KEY_COUNTS = (
    "SELECT SubscriberKey, BatchID, JobID, count(SubscriberKey) AS SubscriberKey_count, "
    "count(BatchID) AS BatchID_count, count(JobID) AS JobID_count FROM sent_origin GROUP BY ALL"
)

SENT_KEY_COUNT_AUDIT = (
    f"WITH l AS (SELECT SubscriberKey, BatchID, JobID, count(*) AS left_count FROM sent_origin WHERE {_KEY_PRESENT} GROUP BY ALL), "
    f"r AS (SELECT SubscriberKey, BatchID, JobID, count(*) AS right_count FROM sent_staging WHERE {_KEY_PRESENT} GROUP BY ALL) "
    "SELECT l.SubscriberKey, l.BatchID, l.JobID, left_count, right_count FROM l JOIN r "
    "ON l.SubscriberKey = r.SubscriberKey AND l.BatchID = r.BatchID AND l.JobID = r.JobID WHERE left_count <> right_count"
)

SENT_COPIES_UNION = (
    f"SELECT {', '.join(ORIGIN_COLUMNS)} FROM sent_origin UNION ALL "
    f"SELECT {', '.join(ORIGIN_COLUMNS)} FROM sent_staging"
)

SENT_DIFF_COUNTS_BY_JOB = (
    f"SELECT o.JobID AS JobID, count(*) AS matched_pairs, "
    f"CAST(sum(CASE WHEN {_ANY} THEN 1 ELSE 0 END) AS BIGINT) AS differing_pairs {_PAIRS} GROUP BY o.JobID"
)

SENT_DIFF_COUNTS_BY_DAY = (
    "SELECT CAST(try_strptime(o.EventDate, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS event_day, count(*) AS matched_pairs, "
    f"CAST(sum(CASE WHEN {_ANY} THEN 1 ELSE 0 END) AS BIGINT) AS differing_pairs {_PAIRS} GROUP BY 1"
)

SENT_PRESENCE_BY_JOB = f"""
WITH lo AS (SELECT o.JobID, 1 AS lone FROM sent_origin o WHERE NOT EXISTS (SELECT 1 FROM sent_staging s WHERE {_ON})),
     ro AS (SELECT s.JobID, 1 AS lone FROM sent_staging s WHERE NOT EXISTS (SELECT 1 FROM sent_origin o WHERE {_ON})),
     t AS (
       SELECT JobID, 1 AS l, 0 AS r, 0 AS lo, 0 AS ro FROM sent_origin
       UNION ALL SELECT JobID, 0, 1, 0, 0 FROM sent_staging
       UNION ALL SELECT JobID, 0, 0, 1, 0 FROM lo
       UNION ALL SELECT JobID, 0, 0, 0, 1 FROM ro)
SELECT JobID, CAST(sum(l) AS BIGINT) AS left_rows, CAST(sum(r) AS BIGINT) AS right_rows,
       CAST(sum(lo) AS BIGINT) AS left_only_rows, CAST(sum(ro) AS BIGINT) AS right_only_rows
FROM t GROUP BY JobID
"""

SENT_TOP_DUPLICATED_KEYS = f"""
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, SubscriberKey, BatchID, JobID) AS INTEGER) AS key_rank,
       SubscriberKey, BatchID, JobID, row_count
FROM (SELECT SubscriberKey, BatchID, JobID, count(*) AS row_count FROM sent_origin WHERE {_KEY_PRESENT} GROUP BY ALL)
QUALIFY key_rank <= 20
"""

# Unicode white space (the White_Space property), as a regular expression class.
_WHITE = "[\\t\\n\\x{000B}\\f\\r \\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

SENT_KEY_QUALITY = "\nUNION ALL ".join(
    f"SELECT '{side}' AS side, '{k}' AS column_name, count(*) AS total_rows, "
    f"CAST(sum(CASE WHEN {k} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_rows, "
    f"CAST(sum(CASE WHEN {k} IS NOT NULL AND regexp_full_match({k}, '" + _WHITE + "*') THEN 1 ELSE 0 END) AS BIGINT) AS blank_rows "
    f"FROM {table}"
    for side, table in (("left", "sent_origin"), ("right", "sent_staging"))
    for k in KEY
)

SENT_JOBS_MISSING = """
WITH t AS (SELECT JobID, 1 AS o, 0 AS s FROM sent_origin UNION ALL SELECT JobID, 0, 1 FROM sent_staging)
SELECT JobID, CAST(sum(o) AS BIGINT) AS origin_rows, CAST(sum(s) AS BIGINT) AS staging_rows FROM t
WHERE JobID IS NULL OR JobID NOT IN (SELECT JobID FROM job_origin WHERE JobID IS NOT NULL)
GROUP BY JobID
"""

SENT_EVENTDATE_OFFSET_PROFILE = f"""
SELECT CAST(epoch(try_strptime(s.EventDate, '%m/%d/%Y %I:%M:%S %p')) - epoch(try_strptime(o.EventDate, '%m/%d/%Y %I:%M:%S %p')) AS BIGINT) AS offset_seconds,
       count(*) AS pairs
{_PAIRS} WHERE o.EventDate IS DISTINCT FROM s.EventDate GROUP BY 1
"""

FEED_KEY_COUNTS_JOINED = f"""
WITH t AS (
  SELECT SubscriberKey, BatchID, JobID, 0 AS src FROM sent_origin WHERE {_KEY_PRESENT}
  UNION ALL SELECT SubscriberKey, BatchID, JobID, 1 FROM sent_staging WHERE {_KEY_PRESENT}
  UNION ALL SELECT SubscriberKey, BatchID, JobID, 2 FROM bounce_origin WHERE {_KEY_PRESENT}
  UNION ALL SELECT SubscriberKey, BatchID, JobID, 3 FROM bounce_staging WHERE {_KEY_PRESENT})
SELECT SubscriberKey, BatchID, JobID,
  CAST(sum(CASE WHEN src = 0 THEN 1 END) AS BIGINT) AS sent_origin_count,
  CAST(sum(CASE WHEN src = 1 THEN 1 END) AS BIGINT) AS sent_staging_count,
  CAST(sum(CASE WHEN src = 2 THEN 1 END) AS BIGINT) AS bounce_origin_count,
  CAST(sum(CASE WHEN src = 3 THEN 1 END) AS BIGINT) AS bounce_staging_count
FROM t GROUP BY ALL
"""

BOUNCE_WITHOUT_SEND = """
SELECT b.SubscriberKey, b.BatchID, b.JobID, count(*) AS bounce_rows FROM bounce_origin b
WHERE NOT EXISTS (SELECT 1 FROM sent_origin s WHERE s.SubscriberKey = b.SubscriberKey AND s.BatchID = b.BatchID AND s.JobID = b.JobID)
GROUP BY ALL
"""


def _long_side(table: str) -> str:
    return "\nUNION ALL ".join(
        f"SELECT SubscriberKey, BatchID, JobID, '{c}' AS column_name, {c} AS value FROM {table} WHERE {_KEY_PRESENT}"
        for c in COMPARED
    )


_REALIGNED = f"""
WITH lo AS (SELECT *, row_number() OVER (PARTITION BY SubscriberKey, BatchID, JobID, column_name ORDER BY value ASC NULLS LAST) AS position
            FROM ({_long_side('sent_origin')})),
     ro AS (SELECT *, row_number() OVER (PARTITION BY SubscriberKey, BatchID, JobID, column_name ORDER BY value ASC NULLS LAST) AS position
            FROM ({_long_side('sent_staging')}))
SELECT lo.SubscriberKey, lo.BatchID, lo.JobID, lo.column_name, CAST(lo.position AS INTEGER) AS position,
       lo.value AS left_value, ro.value AS right_value,
       CASE WHEN lo.value IS NOT DISTINCT FROM ro.value THEN 0 ELSE 1 END AS is_diff
FROM lo JOIN ro ON lo.SubscriberKey = ro.SubscriberKey AND lo.BatchID = ro.BatchID AND lo.JobID = ro.JobID
  AND lo.column_name = ro.column_name AND lo.position = ro.position
"""

SENT_REALIGNED_COMPARE = _REALIGNED

SENT_DOUBLE_CHECK = (
    f"WITH r AS ({_REALIGNED}) SELECT "
    + ", ".join(f"CAST(coalesce(sum(CASE WHEN column_name = '{c}' THEN is_diff END), 0) AS BIGINT) AS {c}_diff" for c in COMPARED)
    + " FROM r"
)

SENT_DUPLICATE_KEY_EFFECT = (
    f"WITH r AS ({_REALIGNED}), rc AS (SELECT column_name, sum(is_diff) AS d FROM r GROUP BY 1), pc AS ("
    + "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, {j} AS ord, sum(CASE WHEN o.{c} IS DISTINCT FROM s.{c} THEN 1 ELSE 0 END) AS d {_PAIRS}"
        for j, c in enumerate(COMPARED)
    )
    + ") SELECT pc.column_name, CAST(coalesce(pc.d, 0) AS BIGINT) AS pair_diffs, CAST(coalesce(rc.d, 0) AS BIGINT) AS realigned_diffs "
    "FROM pc LEFT JOIN rc ON pc.column_name = rc.column_name"
)

_PAIR_ORDER = ", ".join(
    [f"o.{k} ASC NULLS FIRST" for k in KEY]
    + [f"o.{c} ASC NULLS FIRST" for c in COMPARED]
    + [f"s.{c} ASC NULLS FIRST" for c in COMPARED]
)


def _lag_flag(c: str, n: int = 1) -> str:
    return (
        f"CASE WHEN coalesce(s.{c} = lag(o.{c}, {n}) OVER (ORDER BY {_PAIR_ORDER}), false) "
        f"OR (o.{c} IS NULL AND s.{c} IS NULL) THEN 0 ELSE 1 END"
    )


SENT_LAG_MATCH_FLAGS = f"SELECT {_KEYS_O}, " + ", ".join(f"{_lag_flag(c)} AS {c}_lag_diff" for c in COMPARED) + f" {_PAIRS}"

SENT_LAG_AUDIT = (
    f"WITH f AS ({SENT_LAG_MATCH_FLAGS}) SELECT "
    + ", ".join(f"CAST(coalesce(sum({c}_lag_diff), 0) AS BIGINT) AS {c}_lag_diff" for c in COMPARED)
    + " FROM f"
)

SENT_SHIFT_OFFSET_SEARCH = (
    "WITH f AS (SELECT "
    + ", ".join(f"{_lag_flag(c, n)} AS {c}_{n}" for c in COMPARED for n in range(1, 6))
    + f" {_PAIRS}), m AS ("
    + "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, {n} AS \"offset\", CAST(coalesce(sum({c}_{n}), 0) AS BIGINT) AS mismatches FROM f"
        for c in COMPARED
        for n in range(1, 6)
    )
    + ") SELECT column_name, CAST(\"offset\" AS INTEGER) AS \"offset\", mismatches, "
    "row_number() OVER (PARTITION BY column_name ORDER BY mismatches, \"offset\") = 1 AS is_best FROM m"
)

_ORIGIN_OTHERS = [c for c in ORIGIN_COLUMNS if c not in KEY]
_ORIGIN_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in KEY + _ORIGIN_OTHERS)

SENT_ORIGIN_LAG_CHANGE_FLAGS = (
    "SELECT SubscriberKey, BatchID, JobID, "
    + ", ".join(
        f"CASE WHEN coalesce({c} = lag({c}) OVER (ORDER BY {_ORIGIN_ORDER}), false) OR {c} IS NULL THEN 0 ELSE 1 END AS {c}_changed"
        for c in _ORIGIN_OTHERS
    )
    + " FROM sent_origin"
)

SENT_DIFF_EXAMPLES = f"""
WITH d AS ({SENT_DIFF_EXPORT})
SELECT column_name,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY SubscriberKey ASC NULLS FIRST, BatchID ASC NULLS FIRST,
            JobID ASC NULLS FIRST, left_value ASC NULLS FIRST, right_value ASC NULLS FIRST) AS INTEGER) AS example_rank,
       SubscriberKey, BatchID, JobID, left_value, right_value
FROM d QUALIFY example_rank <= 5
"""


def _sent_pair():
    from reconcile.plans.comparison_sql import PairSQL

    return PairSQL("sent_origin", "(SELECT * EXCLUDE (FileYear, FileMonth) FROM sent_staging)", KEY, COMPARED, [])


SENT_DIFF_COUNTS = _sent_pair().diff_counts()
SENT_RECONCILE_TOTALS = _sent_pair().totals()

_ALL = ", ".join(ORIGIN_COLUMNS)
SENT_STAGING_REPAIR = (
    "SELECT CASE WHEN sum(n) > 0 THEN 'insert' ELSE 'delete' END AS action, CAST(abs(sum(n)) AS BIGINT) AS copies, "
    f"{_ALL} FROM (SELECT {_ALL}, 1 AS n FROM sent_origin UNION ALL SELECT {_ALL}, -1 FROM sent_staging) GROUP BY {_ALL} HAVING sum(n) <> 0"
)
