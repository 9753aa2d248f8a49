"""Jobs over the service's own records: submitted tasks, worker status
updates, step previews, model save requests and the file catalog.

Every per-key "latest" or "first" choice is an aggregate (``max_by`` /
``min_by`` over a tie-breaking struct) rather than a window, so Spark
pre-aggregates per task before the shuffle and a very busy account, task or
path costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators.ordered import gap_sessions, next_value, range_sorted
from weft.operators.rows import with_global_position
from weft.session import fresh_path
from weft.sources.tables import read_table, upsert_versioned

# Node types a job document may use; also the model types a trainer saves.
NODE_TYPES = (
    "data-instream", "model-instream", "data-outstream", "model-outstream",
    "kmeans", "fpgrowth", "logistic-regression", "word2vec", "decision-tree",
    "svm", "naive-bayes", "sort", "normalization", "split-col", "cache",
    "distinct-col", "distinct-row", "map", "filter", "sample", "predict",
)
# The trainers whose models can be saved.
MODEL_TYPES = ("kmeans", "fpgrowth", "logistic-regression", "word2vec", "decision-tree", "svm", "naive-bayes")


def not_deleted(col: str = "is_deleted") -> Column:
    """True unless the flag is true (null means not deleted)."""
    return ~F.coalesce(F.col(col), F.lit(False))


def month_of(ts: str) -> Column:
    return F.date_format(F.col(ts), "yyyy-MM")


def micros_between(start, end) -> Column:
    """Microseconds from ``start`` to ``end`` (timestamps with or without time zone)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e)


def usable_updates(updates: DataFrame) -> DataFrame:
    """Status updates with a known event time. Re-deliveries are exact copies."""
    return updates.where(F.col("at").isNotNull())


def latest_update_per_task(updates: DataFrame) -> DataFrame:
    """Per task: the status of the latest usable update, its time and counts.

    The latest update has the greatest ``at``, ties by greater update_id.
    Re-delivered copies do not change the latest update, and the distinct
    count ignores them.
    """
    u = usable_updates(updates)
    return u.groupBy("task_id").agg(
        F.max_by("status", F.struct("at", "update_id")).alias("update_status"),
        F.max("at").alias("last_at"),
        F.count_distinct("update_id").alias("n_updates"),
    )


def current_task_status(tasks: DataFrame, updates: DataFrame) -> DataFrame:
    """job_tasks rows with ``current_status`` folded in from status updates."""
    latest = latest_update_per_task(updates)
    return tasks.join(latest, "task_id", "left").withColumn(
        "current_status", F.coalesce("update_status", "status")
    )


def is_running(status: Column) -> Column:
    return (status == "running") | status.startswith("running step:")


def task_durations(spark: SparkSession, root: str) -> DataFrame:
    """Run time statistics per account and final status."""
    tasks = read_table(spark, root, "job_tasks")
    done = tasks.where(not_deleted() & F.col("status").isin("Success", "Fail") & F.col("ended_at").isNotNull())
    secs = micros_between("submitted_at", "ended_at") / F.lit(1e6)
    return done.groupBy("account_id", "status").agg(
        F.count(F.lit(1)).alias("n_tasks"), F.avg(secs).alias("avg_secs"), F.max(secs).alias("max_secs")
    )


def account_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per account: submitted, succeeded, failed and deleted jobs, first and last submission."""
    accounts = read_table(spark, root, "accounts").select("account_id", "login")
    tasks = read_table(spark, root, "job_tasks")
    per_account = tasks.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_submitted"),
        F.count(F.when(F.col("status") == "Success", 1)).alias("n_success"),
        F.count(F.when(F.col("status") == "Fail", 1)).alias("n_fail"),
        F.count(F.when(F.col("is_deleted"), 1)).alias("n_deleted"),
        F.min("submitted_at").alias("first_submitted"),
        F.max("submitted_at").alias("last_submitted"),
    )
    out = accounts.join(per_account, "account_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "account_id", "login",
        *[F.coalesce(c, zero).alias(c) for c in ("n_submitted", "n_success", "n_fail", "n_deleted")],
        "first_submitted", "last_submitted",
    )


# A failed node's log line: node <id> (<type>) failed: <reason>
FAILURE_LOG = r"(?s)\Anode (.+?) \((.+?)\) failed: (.*)\z"


def failure_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Failed jobs grouped by the node type and reason in their log."""
    failed = read_table(spark, root, "job_tasks").where(F.col("status") == "Fail")
    matches = F.col("log").rlike(FAILURE_LOG)
    typed = failed.select(
        F.when(matches, F.regexp_extract("log", FAILURE_LOG, 2)).alias("node_type"),
        F.when(matches, F.regexp_extract("log", FAILURE_LOG, 3)).otherwise(F.col("log")).alias("reason"),
    )
    return typed.groupBy("node_type", "reason").agg(F.count(F.lit(1)).alias("n_tasks"))


def stuck_tasks(spark: SparkSession, root: str, silent_hours: float = 24.0) -> DataFrame:
    """Running tasks whose last status update is more than a day before the newest one received."""
    tasks = read_table(spark, root, "job_tasks")
    updates = read_table(spark, root, "status_updates")
    # ``now`` is a scalar subquery: one value computed once for all tasks.
    now = updates.select(F.max("received_at")).scalar()
    current = current_task_status(tasks.where(not_deleted()), updates)
    silent = micros_between("last_at", now)
    out = current.where(is_running(F.col("current_status")) & F.col("last_at").isNotNull())
    return out.where(silent > F.lit(int(silent_hours * 3600 * 1e6))).select(
        "task_id", "account_id", F.col("current_status").alias("status"), "last_at",
        (silent / F.lit(3600 * 1e6)).alias("hours_silent"),
    )


def daily_success_rate(spark: SparkSession, root: str) -> DataFrame:
    """Daily submitted, succeeded and failed jobs with the success rate."""
    tasks = read_table(spark, root, "job_tasks").where(not_deleted())
    daily = tasks.groupBy(F.to_date("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_submitted"),
        F.count(F.when(F.col("status") == "Success", 1)).alias("n_success"),
        F.count(F.when(F.col("status") == "Fail", 1)).alias("n_fail"),
    )
    done = F.col("n_success") + F.col("n_fail")
    return daily.withColumn("success_rate", F.when(done > 0, F.col("n_success") / done))


def account_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Each account's submissions grouped into sessions split by gaps over 30 minutes.

    The scan in time order runs per (account, range partition), so an account
    with a large share of all submissions is split over many tasks.
    """
    tasks = read_table(spark, root, "job_tasks").select("account_id", "submitted_at", "task_id")
    sessions = gap_sessions(tasks, "account_id", "submitted_at", "task_id", gap_minutes * 60 * 1_000_000)
    return sessions.select("account_id", "session_start", "session_end", F.col("n_rows").alias("n_tasks"))


def current_files(files: DataFrame) -> DataFrame:
    """One current file per (account_id, path): latest upload, ties by greater file_id."""
    latest = F.struct("uploaded_at", "file_id")
    cur = files.groupBy("account_id", "path").agg(
        F.max_by(F.struct("file_id", "uploaded_at", "kind", "separator"), latest).alias("cur"),
        F.count(F.lit(1)).alias("versions"),
    )
    return cur.select("account_id", "path", "cur.file_id", "cur.uploaded_at", "cur.kind", "cur.separator",
                      "versions")


def merge_file_catalog(current: DataFrame | None, uploads: DataFrame) -> DataFrame:
    """Upsert uploads into a current-catalog table keyed by (account_id, path).

    ``current`` is the catalog so far (or None); the result keeps, per key,
    the latest file over both, and adds up the versions.
    """
    new = current_files(uploads)
    if current is None:
        return new
    both = current.unionByName(new)
    merged = both.groupBy("account_id", "path").agg(
        F.max_by(F.struct("file_id", "uploaded_at", "kind", "separator"),
                 F.struct("uploaded_at", "file_id")).alias("cur"),
        F.sum("versions").alias("versions"),
    )
    return merged.select("account_id", "path", "cur.file_id", "cur.uploaded_at", "cur.kind", "cur.separator",
                         "versions")


def upsert_file_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Upsert all uploads into a current-catalog table keyed by owner and path; return the table."""
    table = fresh_path(spark, "catalog")
    return upsert_versioned(spark, table, read_table(spark, root, "data_files"), merge_file_catalog)


def account_storage_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per account: current files, their lines, and upload-folder file count and bytes."""
    accounts = read_table(spark, root, "accounts").select("account_id")
    cur = current_files(read_table(spark, root, "data_files")).select("account_id", "file_id")
    lines_per_file = read_table(spark, root, "text_lines").groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    files = cur.join(lines_per_file, "file_id", "left").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum(F.coalesce("n", F.lit(0))).alias("n_lines")
    )
    folders = read_table(spark, root, "folder_files").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("folder_files_count"),
        F.sum(F.octet_length("content")).alias("folder_bytes"),
    )
    out = accounts.join(files, "account_id", "left").join(folders, "account_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "account_id",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
          for c in ("n_files", "n_lines", "folder_files_count", "folder_bytes")],
    )


def resolved_saves(saves: DataFrame) -> DataFrame:
    """Each model save request with ``accepted`` and ``reason``.

    A request of unknown type is refused ('unknown_type') and takes no path.
    Among known-type requests for one (account_id, path), the earliest (ties
    by least save_id) is accepted ('ok'); the others find the path taken
    ('path_exists'), so the stored model is never overwritten.
    """
    known = F.col("model_type").isin(*MODEL_TYPES)
    winners = saves.where(known).groupBy("account_id", "path").agg(
        F.min_by("save_id", F.struct("requested_at", "save_id")).alias("_winner")
    )
    joined = saves.join(winners, ["account_id", "path"], "left")
    reason = (F.when(~known, "unknown_type")
              .when(F.col("save_id") == F.col("_winner"), "ok")
              .otherwise("path_exists"))
    return joined.withColumn("reason", reason).withColumn("accepted", F.col("reason") == "ok").drop("_winner")


def match_stored_models(requests: DataFrame, saves: DataFrame, at: str) -> DataFrame:
    """Load requests with the stored model that each finds under its account's model folder.

    A request made at time ``at`` is refused with 'unknown_type' when its declared
    ``model_type`` is not a model type, 'missing_path' when no accepted save of that
    account and path was requested by then, and 'type_mismatch' when the stored model
    is of another type; else its ``status`` is 'ok'. ``save_id`` names the model found,
    also for refused requests. Accepted saves are unique per account and path, so each
    request stays one row.
    """
    stored = resolved_saves(saves).where(F.col("accepted")).select(
        "account_id", "path", F.col("save_id").alias("_found"), F.col("model_type").alias("_type"),
        F.col("requested_at").alias("_saved_at"))
    joined = requests.join(stored, ["account_id", "path"], "left")
    present = F.coalesce(F.col("_saved_at") <= F.col(at), F.lit(False))
    status = (F.when(~F.coalesce(F.col("model_type").isin(*MODEL_TYPES), F.lit(False)), "unknown_type")
              .when(~present, "missing_path")
              .when(F.col("_type") != F.col("model_type"), "type_mismatch")
              .otherwise("ok"))
    return joined.withColumn("status", status).withColumn("save_id", F.when(present, F.col("_found"))).drop(
        "_found", "_type", "_saved_at")


def stored_model_usage(spark: SparkSession, root: str) -> DataFrame:
    """Successful and refused loads of every stored model, to find models that nobody uses."""
    saves = read_table(spark, root, "model_saves")
    loads = match_stored_models(read_table(spark, root, "model_loads"), saves, "requested_at")
    used = loads.where(F.col("save_id").isNotNull()).groupBy("save_id").agg(
        F.count_if(F.col("status") == "ok").alias("n_loads"), F.count_if(F.col("status") != "ok").alias("n_refused"),
        F.max(F.when(F.col("status") == "ok", F.col("requested_at"))).alias("last_loaded_at"))
    stored = resolved_saves(saves).where(F.col("accepted")).select("save_id", "account_id", "path", "model_type")
    return stored.join(used, "save_id", "left").fillna(0, ["n_loads", "n_refused"])


def resolve_model_saves(spark: SparkSession, root: str) -> DataFrame:
    """Which model save requests succeed, and why the others do not."""
    saves = read_table(spark, root, "model_saves")
    return resolved_saves(saves).select("save_id", "accepted", "reason")


def model_type_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly count of accepted model saves per model type."""
    saves = resolved_saves(read_table(spark, root, "model_saves")).where(F.col("accepted"))
    return saves.groupBy(month_of("requested_at").alias("month"), "model_type").agg(
        F.count(F.lit(1)).alias("n_saves")
    )


def latest_previews(previews: DataFrame) -> DataFrame:
    """Per (task_id, step): the preview with the greatest preview_id."""
    best = previews.groupBy("task_id", "step").agg(
        F.max_by(F.struct("preview_id", "data"), F.col("preview_id")).alias("p")
    )
    return best.select("task_id", "step", "p.preview_id", "p.data")


def merge_latest_previews(current: DataFrame | None, previews: DataFrame) -> DataFrame:
    """Upsert new previews into a latest-preview table keyed by (task_id, step)."""
    if current is None:
        return latest_previews(previews)
    return latest_previews(current.unionByName(previews.select("task_id", "step", "preview_id", "data")))


def latest_step_previews(spark: SparkSession, root: str) -> DataFrame:
    """Upsert previews into a latest-preview table keyed by task and step; return the table."""
    table = fresh_path(spark, "latest-previews")
    previews = read_table(spark, root, "step_previews")
    return upsert_versioned(spark, table, previews, merge_latest_previews)


def task_step_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per task, when each step started and the seconds until the next update.

    The next update comes from a balanced ordered scan per (task, range
    partition), so a task with very many updates does not fall to one task.
    """
    updates = usable_updates(read_table(spark, root, "status_updates")).dropDuplicates(["update_id"])
    order = ["at", "update_id"]
    rows = range_sorted(updates.select("task_id", "update_id", "status", "at"), ["task_id", *order])
    timed = next_value(rows, "task_id", order, "at", "_next_at")
    steps = timed.where(F.col("status").startswith("running step:"))
    return steps.select(
        "task_id", "update_id", F.expr("substring(status, 14)").alias("step"),
        F.col("at").alias("started_at"), (micros_between("at", "_next_at") / F.lit(1e6)).alias("secs_to_next"),
    )


def requeue_interrupted_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Tasks to run again or still to run after a worker stop, in queue order."""
    tasks = read_table(spark, root, "job_tasks").where(not_deleted())
    updates = read_table(spark, root, "status_updates")
    cur = current_task_status(tasks, updates)
    queued = cur.where((F.col("current_status") == "waiting") | is_running(F.col("current_status"))).select(
        "task_id", "account_id", "submitted_at", F.col("current_status").alias("status")
    )
    ranked = with_global_position(queued, [F.col("submitted_at").asc(), F.col("task_id").asc()], "queue_pos")
    return ranked.select("task_id", "account_id", "submitted_at", "status", "queue_pos")


# A preview element: a quoted string (single or double quotes, backslash
# escapes) or a number as Python writes it. Possessive quantifiers keep the
# Java matcher iterative on long elements.
_PREVIEW_ELEMENT = (
    r"'[^'\\]*+(?:\\.[^'\\]*+)*+'"
    r'|"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    r"|[+-]?(?:[0-9]++\.?[0-9]*+(?:[eE][+-]?[0-9]++)?|\.[0-9]++(?:[eE][+-]?[0-9]++)?|inf|nan)"
)
_PREVIEW_BARE = rf"(?s)\A(?:{_PREVIEW_ELEMENT})\z"


# An escaped character by its hexadecimal code point (surrogates are not characters), any other
# escape, or text without escapes.
_CODE_ESCAPE = (
    r"\\x[0-9a-fA-F]{2}|\\u(?![dD][89a-fA-F])[0-9a-fA-F]{4}"
    r"|\\U(?:0000(?![dD][89a-fA-F])|000[1-9a-fA-F]|0010)[0-9a-fA-F]{4}"
)
_ESCAPED_PIECE = rf"(?s)({_CODE_ESCAPE}|\\.|[^\\]++)"
_PLAIN_ESCAPES = {r"\\": "\\", r"\'": "'", r'\"': '"', r"\n": "\n", r"\t": "\t", r"\r": "\r"}


def _unescaped(piece: Column) -> Column:
    code = F.decode(F.unhex(F.lpad(F.substring(piece, 3, 8), 8, "0")), "UTF-32")
    text = F.when(piece.rlike(rf"\A(?:{_CODE_ESCAPE})\z"), code)
    for escape, char in _PLAIN_ESCAPES.items():
        text = text.when(piece == escape, char)
    return text.otherwise(piece)


def _unquote(token: Column) -> Column:
    """Strip quotes from a quoted element and undo backslash escapes; unknown escapes stay as written."""
    body = F.substring(token, F.lit(2), F.length(token) - 2)
    pieces = F.regexp_extract_all(body, F.lit(_ESCAPED_PIECE), 1)
    s = F.when(F.instr(body, "\\") == 0, body).otherwise(F.array_join(F.transform(pieces, _unescaped), ""))
    quoted = token.startswith("'") | token.startswith('"')
    return F.when(quoted, s).otherwise(token)


def parse_preview_literal(data: Column) -> Column:
    """Array of strings from a stored Python-style literal of a row.

    '[e1, e2, ...]' gives its elements; one bare element gives a one-element
    array; numbers are kept as written and quoted strings are unquoted. Null
    or unparseable text gives null.
    """
    tokens = F.regexp_extract_all(data, F.lit(f"({_PREVIEW_ELEMENT})"), 1)
    # A list is well formed when its elements, joined again by ", " inside
    # brackets, give back the text exactly: nothing was skipped between them.
    is_list = F.concat(F.lit("["), F.array_join(tokens, ", "), F.lit("]")) == data
    return (F.when(is_list, F.transform(tokens, _unquote))
            .when(data.rlike(_PREVIEW_BARE), F.array(_unquote(data))))


def parse_step_previews(spark: SparkSession, root: str) -> DataFrame:
    """Stored step previews turned back into arrays of strings."""
    previews = read_table(spark, root, "step_previews")
    return previews.select("preview_id", "task_id", "step", parse_preview_literal(F.col("data")).alias("values"))
