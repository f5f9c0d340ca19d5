"""Insert-if-absent loading of lesson batches.

A batch row is added when its key ``(student_id, lesson_date, lesson_type)``
(exact text, NULL equal to NULL) is neither stored nor taken by an earlier
row.  Applying batches one after another in arrival order adds exactly the
first accepted row of every key that is not stored, so the whole history of
batches is loaded with one ordered aggregation (``min_by`` over the arrival
order, partially aggregated before the shuffle, so a key repeated in many
files costs one row per map task) and one NULL-safe anti-join against the
stored keys.  The candidates are written to the shared folder first, so Spark
knows how few they are: it broadcasts them to the stored lessons of their dates,
and a nightly load does not shuffle the lesson history.

The lesson table keeps a hash of each row's key, with a Bloom filter for each part
of a file.  A load of few lessons asks for their hashes, so back-dated lessons do not
make it read all that is stored since their dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.functions import dates, ids
from feeledger.operators import validation as checks
from feeledger.session import stored as saved

KEY = ["student_id", "lesson_date", "lesson_type"]
LESSON_COLUMNS = ["student_id", "lesson_date", "lesson_type", "student_name"]
#: Columns of a candidate row: the lesson, where it came from, and its place
#: in arrival order (``phase``, ``batch_time``, ``source_file``, ``position``).
CANDIDATE_COLUMNS = [*LESSON_COLUMNS, "source_file", "position", "phase", "batch_time"]
ORDER = ["phase", "batch_time", "source_file", "position"]

#: Column of the stored lesson table that holds the hash of the key.
KEY_HASH = "lesson_key"
#: Loads of up to so many lessons look for their keys by hash.  The hashes go into the
#: scan's filter, and each adds to the chance that a Bloom filter lets a part pass.
KEYS_ASKED = 2_000

SHEET_PHASE = 0
WORKBOOK_PHASE = 1


# --- candidate rows ---------------------------------------------------------

def sheet_candidates(rows: DataFrame, whole_file: bool = True) -> DataFrame:
    """Sheet export rows bound by position and converted: integer id after
    trimming, strict dotted date.  With ``whole_file`` an export holding any
    bad row is rejected entirely; otherwise only bad rows are left out."""
    if whole_file:
        accepted = sheet_file_verdicts(rows).where(F.col("accepted")).select("source_file")
        rows = rows.join(accepted, "source_file", "left_semi")
    else:
        rows = rows.where(checks.sheet_problem().isNull())
    return rows.select(
        ids.sheet_student_id("student_id").alias("student_id"),
        dates.strict_dotted_date("lesson_date").alias("lesson_date"),
        "lesson_type", "student_name", "source_file",
        F.col("row_number").cast("int").alias("position"),
        F.lit(SHEET_PHASE).alias("phase"),
        F.col("exported_at").alias("batch_time"))


def workbook_candidates(listing: DataFrame, rows: DataFrame, files: DataFrame | None = None,
                        check_ids: bool = True) -> DataFrame:
    """Rows of accepted workbooks, converted (whole-number ids such as
    ``'1043.0'``, mixed-format dates).

    ``files`` optionally restricts the workbooks (a frame with ``path``), e.g.
    to the newest per folder.  With ``check_ids=False`` (the plain loader) a
    NULL or blank id is loaded as NULL and only a non-numeric id rejects the
    file; a missing required column or a bad date always does.
    """
    if check_ids:
        student_id = ids.workbook_student_id("student_id")
    else:
        student_id = F.when(~ids.is_blank("student_id"), ids.workbook_student_id("student_id"))
    if files is not None:
        listing = listing.join(files.select("path"), "path", "left_semi")
    rows = rows.join(listing.select(F.col("path").alias("source_file")), "source_file", "left_semi")
    accepted = checks.file_verdicts(listing, rows, check_ids=check_ids).where(F.col("accepted"))
    kept = rows.join(accepted.select(F.col("path").alias("source_file"),
                                     F.col("modification_time").alias("batch_time")),
                     "source_file", "inner")
    return kept.select(
        student_id.alias("student_id"),
        dates.workbook_date("lesson_date").alias("lesson_date"),
        "lesson_type", "student_name", "source_file",
        F.col("sheet_row").cast("int").alias("position"),
        F.lit(WORKBOOK_PHASE).alias("phase"),
        "batch_time")


def converted_candidates(listing: DataFrame, rows: DataFrame) -> DataFrame:
    """As :func:`workbook_candidates`, for rows with converted ids and dates.  The accepted
    files are saved first: they are few, and so the rows need not be shuffled by file."""
    verdicts = checks.file_verdicts(listing, rows, bad_row=F.col("student_id").isNull() | F.col("lesson_date").isNull())
    accepted = saved(verdicts.where("accepted").select(F.col("path").alias("source_file"), F.col("modification_time").alias("batch_time")), "accepted-files")
    return rows.join(accepted, "source_file").select(
        *LESSON_COLUMNS, "source_file", F.col("sheet_row").cast("int").alias("position"), F.lit(WORKBOOK_PHASE).alias("phase"), "batch_time")


def newest_per_folder(listing: DataFrame) -> DataFrame:
    """Per folder, the loadable workbook with the greatest modification
    time (ties to the greater path): ``folder, path, modification_time``."""
    books = checks.loadable_workbooks(listing)
    newest = F.max_by(F.struct("path", "modification_time"), F.struct("modification_time", "path"))
    return books.groupBy("folder").agg(newest.alias("n")).select("folder", "n.path", "n.modification_time")


# --- insert-if-absent ---------------------------------------------------------

def first_per_key(candidates: DataFrame, order=ORDER, key=KEY, within: list | None = None, copies: str | None = None) -> DataFrame:
    """The earliest candidate of every key (per ``within`` group when
    given, e.g. per batch); grouping treats NULL key parts as equal.  With
    ``copies`` a column of that name counts the candidates of the key."""
    groups = [*(within or []), *key]
    others = [c for c in candidates.columns if c not in groups]
    first = F.min_by(F.struct(*others), F.struct(*order))
    counted = [F.count(F.lit(1)).alias(copies)] if copies else []
    return candidates.groupBy(*groups).agg(first.alias("_first"), *counted).select(*groups, "_first.*", *([copies] if copies else []))


def null_safe(left: str, right: str, key=KEY) -> Column:
    """Equal keys of two aliased tables; NULL equals NULL."""
    cond = None
    for k in key:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


def key_hash() -> Column:
    """Equal for equal keys; NULL equals NULL."""
    return F.xxhash64(*KEY).alias(KEY_HASH)


def possibly_stored(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored lessons that can share a key with a candidate: those of the
    candidates' dates and, if the candidates are few, of their key hashes."""
    first, last, count = candidates.agg(F.min("lesson_date"), F.max("lesson_date"), F.count(F.lit(1))).first()
    if KEY_HASH in stored.columns and count <= KEYS_ASKED:
        stored = stored.where(F.col(KEY_HASH).isin([row[0] for row in candidates.select(key_hash()).distinct().collect()]))
    return stored.where(F.col("lesson_date").between(F.lit(first), F.lit(last)) | F.col("lesson_date").isNull())


def not_stored(candidates: DataFrame, stored: DataFrame, key=KEY) -> DataFrame:
    """Candidates whose key no stored row has (NULL-safe comparison)."""
    candidates = saved(candidates, "load-candidates")
    stored = possibly_stored(candidates, stored)
    wanted = candidates.select(*key).alias("_w")
    relevant = stored.select(*key).alias("_s").join(wanted, null_safe("_s", "_w", key), "left_semi")
    return candidates.alias("_c").join(relevant.alias("_r"), null_safe("_c", "_r", key), "left_anti")


def new_lessons(candidates: DataFrame, stored: DataFrame, copies: str | None = None) -> DataFrame:
    """What loading ``candidates`` in order adds to ``stored``: the first
    candidate of every key that is not stored, with their number in the column
    ``copies`` if that is given."""
    return not_stored(first_per_key(candidates, copies=copies), stored)


def unseen_rows(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidate rows (repeats kept) whose key is not stored."""
    return not_stored(candidates, stored)


# --- per-file accounting -------------------------------------------------------

def file_audit(files: DataFrame, candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Per incoming file: rows read, accepted, rows added and rows already
    known (stored, or earlier in the load order).

    ``files`` has ``source_file, rows_read, accepted``; ``candidates`` are
    the accepted rows.  Rows added per file are counted from the winning
    file of each new key, so no row is joined back.
    """
    added = (new_lessons(candidates, stored)
             .groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_added")))
    joined = files.join(added, "source_file", "left")
    rows_added = F.when(F.col("accepted"), F.coalesce(F.col("rows_added"), F.lit(0))).otherwise(F.lit(0))
    rows_known = F.when(F.col("accepted"), F.col("rows_read") - rows_added).otherwise(F.lit(0))
    return joined.select("source_file", "rows_read", "accepted",
                         rows_added.cast("bigint").alias("rows_added"),
                         rows_known.cast("bigint").alias("rows_known"))


def sheet_file_verdicts(rows: DataFrame) -> DataFrame:
    """``source_file, rows_read, accepted`` for every sheet export."""
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        (F.count_if(checks.sheet_problem().isNotNull()) == 0).alias("accepted"))
