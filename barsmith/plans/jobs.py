"""Persisted jobs over a :class:`~barsmith.plans.store.TableStore`.

Tables in the store:

``raw``            raw bars plus ``apply_order`` of the landed file each row came from
``staged``         staged prices, partitioned by month of ``report_date``
``mart``           closing metrics, partitioned by month; ``staged_days`` tells which months a change affects
``report``         the published report, text cells under the mart's column names
``raw_base``       the raw store as it was before landed files were first replayed
``landing_log``    every landed line received, split by ranges of ``request_id``
``file_status``    the verdict and apply key of every landed file seen
``runs``           days completed by a catch-up

Every step writes new files and publishes them with one manifest swap, so a
failed step leaves the previous table; each job can be rerun and converges to
the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.functions.dates import parse_iso_date
from barsmith.functions.prices import nan_to_null
from barsmith.operators import metrics, report, staging
from barsmith.operators import ranges
from barsmith.operators.ranges import last_cover
from barsmith.plans.mart import rebuild_mart, refresh_mart
from barsmith.plans.months import NO_DATE, month_of_day, month_of_text, months_between
from barsmith.plans.store import TableStore
from barsmith.session import cut_lineage
from barsmith.schemas import RAW, RAW_COLUMNS, REPORT, STAGED, METRIC_COLUMNS
from barsmith.sources import landing, provider
from barsmith.sources.batch_files import read_batches, write_batches

RAW_STORED = T.StructType(RAW.fields + [T.StructField("apply_order", T.DecimalType(38, 0))])
# Cells keep their spaces, quotes and line breaks.
EXACT_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _partitioned(store: TableStore, name: str) -> bool:
    return store.exists(name) and "all" not in store.partitions(name)


def _as_date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


# Staging and the mart.

def stage_interval(store: TableStore, start, end, only: list[str] | None = None, notes: dict | None = None) -> DataFrame:
    """Replace ``[start, end]`` of the staged table with the raw rows of that interval.

    Only the months meeting the interval are rewritten, or those of them in ``only``; the staged table is
    created on the first run. Every raw date text is checked, so an invalid
    one fails the run before anything is published.
    """
    start, end = _as_date(start), _as_date(end)
    store.create_if_missing("staged", STAGED)
    staged = store.read("staged")
    months = [m for m in months_between(start, end) if only is None or m in only]
    # A partitioned raw store was checked when written, so only the interval's
    # months are read; an attached raw table is read, and checked, in full.
    raw = store.read("raw", months if _partitioned(store, "raw") else None).select(*RAW_COLUMNS)
    if _partitioned(store, "staged") or not store.partitions("staged"):
        in_months = store.read("staged", months)
        changed = staging.stage_interval(in_months, raw, start, end)
        if not months:
            # A reversed interval replaces nothing, but raw dates are still checked.
            staging.stage_prices(raw, start, end).count()
            return store.read("staged")
        store.replace_partitions("staged", changed, month_of_day(), months, notes)
    else:
        store.publish("staged", staging.stage_interval(staged, raw, start, end), month_of_day(), notes)
    return store.read("staged")


def follow_raw(store: TableStore, start, end) -> DataFrame:
    """Bring ``[start, end]`` of the staged table, and the mart, up to date with the raw store.

    The staged table notes the version of the raw store it was made from, so only months whose raw
    rows changed since are staged again, and the mart changes only near rows that differ.
    """
    ensure_raw(store)
    now, span = store.version("raw"), [str(start), str(end)]
    noted = store.notes("staged") if store.exists("staged") else {}
    old, new = store.partitions("raw", noted["raw"]) if noted.get("span") == span else {"all": ""}, store.partitions("raw")
    changed = sorted(m for m in {*old, *new} if old.get(m) != new.get(m))
    months = None if "all" in changed else [m for m in changed if m in months_between(_as_date(start), _as_date(end))]
    if months is None or months:
        stage_interval(store, start, end, months, {"raw": now, "span": span})
    return refresh_mart(store)


def staging_append(store: TableStore, start, end) -> DataFrame:
    """Append the staged rows of ``[start, end]`` without removing anything first."""
    start, end = _as_date(start), _as_date(end)
    # A partitioned raw store was checked when written; an attached one is read, and checked, in full.
    raw = store.read("raw", months_between(start, end) if _partitioned(store, "raw") else None).select(*RAW_COLUMNS)
    fresh = staging.stage_prices(raw, start, end)
    if not store.exists("staged"):
        store.publish("staged", fresh, month_of_day())
    elif _partitioned(store, "staged"):
        months = months_between(start, end)
        if months:
            old = store.read("staged", months)
            store.replace_partitions("staged", old.unionByName(fresh), month_of_day(), months)
        else:
            fresh.count()
    else:
        store.publish("staged", store.read("staged").unionByName(fresh), month_of_day())
    return store.read("staged")


def split_staged(store: TableStore) -> None:
    """Write an attached staged table into months once, so that later steps touch only some of them."""
    if not _partitioned(store, "staged"):
        store.publish("staged", store.read("staged"), month_of_day())


def drop_overlap(store: TableStore, start, end, date_column: str = "report_date") -> DataFrame:
    """Remove the staged rows in ``[start, end]``, atomically; months outside the interval keep their files."""
    start, end = _as_date(start), _as_date(end)
    if _partitioned(store, "staged") and date_column == "report_date":
        months = sorted(set(months_between(start, end)) & set(store.partitions("staged")))
        if months:
            kept = staging.drop_overlap(store.read("staged", months), start, end)
            store.replace_partitions("staged", kept, month_of_day(), months)
    else:
        store.publish("staged", staging.drop_overlap(store.read("staged"), start, end, date_column), month_of_day())
    return store.read("staged")


def build_mart(store: TableStore, start, end) -> DataFrame:
    """Stage ``[start, end]``, then rebuild the mart over all staged history."""
    stage_interval(store, start, end)
    return rebuild_mart(store)


def interval_backfill(store: TableStore, start, end) -> DataFrame:
    """Restage ``[start, end]`` and bring the mart up to date, as ``build_mart`` would leave it.

    Only the months that hold changed rows, or rows near enough to matter to their metrics, are read and rewritten.
    """
    stage_interval(store, start, end)
    return refresh_mart(store)


# Ingest from the provider.

def ingest_quotes(store: TableStore, universe: DataFrame, provider_history: DataFrame,
                  as_of, landing_root: str | None = None) -> DataFrame:
    """Fetch ``[as_of - 500 days, as_of)`` for every active ticker, land it and replace it in raw.

    Each ticker's batch is landed as one CSV file named by its batch id, and
    kept as one snapshot per batch id; both replace earlier files of the same
    name. The raw range is then replaced for the active tickers with one
    manifest swap, so readers see the old or the new raw store.
    """
    as_of = _as_date(as_of)
    store.create_if_missing("raw", RAW_STORED)
    plan = provider.extract_request_plan(universe, as_of)
    start, end = as_of - dt.timedelta(days=provider.LOOKBACK_DAYS), as_of
    bars = (provider_history.withColumn("_day", F.to_date("trade_date"))
            .where((F.col("_day") >= F.lit(start)) & (F.col("_day") < F.lit(end))))
    fetched = bars.join(plan.select("ticker", "batch_id"), "ticker")
    # The fetched rows feed the landed files, the snapshots and the raw store;
    # materialising them once keeps the provider scan and join to one pass.
    normalized = cut_lineage(fetched.select(
        "batch_id", F.col("_day").cast("string").alias("date"), "open", "high", "low", "close",
        F.col("volume").cast("double").alias("volume"), "ticker"))
    if landing_root:
        land_batches(normalized, plan.select("ticker", "batch_id"), landing_root)
    if store.exists("landing_log"):
        return _ingest_through_replay(store, plan, normalized, as_of)
    added = normalized.select(
        "date", *[nan_to_null(c).alias(c) for c in ("open", "high", "low", "close")],
        "volume", "ticker", F.lit(None).cast("decimal(38,0)").alias("apply_order"))
    last = end - dt.timedelta(days=1)
    months = months_between(start, last)
    current = store.read("raw", months if _partitioned(store, "raw") else None)
    checked = current.withColumn("_day", parse_iso_date("date", "stored date"))
    active = plan.select("ticker", F.lit(True).alias("_active"))
    marked = checked.join(active, "ticker", "left")
    covered = F.coalesce(F.col("_active") & F.col("_day").between(F.lit(start), F.lit(last)),
                         F.lit(False))
    kept = marked.where(~covered).select(*RAW_STORED.fieldNames())
    if _partitioned(store, "raw"):
        new_rows = kept.unionByName(added)
        store.replace_partitions("raw", new_rows, month_of_text(), months)
    else:
        store.publish("raw", kept.unionByName(added), month_of_text())
    return store.read("raw").select(*RAW_COLUMNS)


def _ingest_through_replay(store: TableStore, plan: DataFrame, normalized: DataFrame,
                           as_of: dt.date) -> DataFrame:
    """Apply an ingest run to a store that also replays landed files.

    Each ticker's fetch becomes an applied request, requested at the start of
    ``as_of`` (UTC) and identified by a negative id derived from its ticker and range,
    so later landed files order against it exactly as they order against
    each other. Only the keys its ranges and rows touch are recomputed.
    """
    _prepare_incremental(store)
    run_at = dt.datetime.combine(as_of, dt.time(0), tzinfo=dt.timezone.utc)
    requests = cut_lineage(plan.select(
        _own_id("ticker", "range_start", "range_end").alias("request_id"), "ticker", "range_start", "range_end",
        F.lit(run_at).cast("timestamp").alias("requested_at")))
    keyed = _keyed_requests(requests)
    status = (keyed.select("request_id", F.lit(True).alias("loads"),
                           F.lit(None).cast("int").alias("first_bad_line"),
                           "ticker", "range_start", "range_end", "apply_order"))
    arrived = requests.select("request_id")
    seen = _record_verdicts(store, status)
    ids = requests.select("ticker", "request_id")
    rows = (normalized.join(ids, "ticker").join(keyed.select("request_id", "apply_order"), "request_id")
            .select("request_id", "date",
                    *[nan_to_null(c).alias(c) for c in ("open", "high", "low", "close")],
                    "volume", "ticker", "apply_order"))
    _recompute_touched(store, arrived, keyed, rows, seen, final=True)
    return store.read("raw").select(*RAW_COLUMNS)


def land_batches(normalized: DataFrame, batches: DataFrame, landing_root: str) -> None:
    """Write each batch as one CSV file ``<landing_root>/files/ticker=<ticker>/batch_id=<id>/part-*.txt``
    with a header line, and its rows as a Parquet snapshot under ``snapshots``.

    Two tickers can share a batch id, so each has its own folder. Files and snapshots written
    replace earlier ones of the same name; others stay. A batch without rows gets a header and an empty snapshot.
    """
    named = ["ticker", "batch_id"]
    lines = normalized.select(*named, F.col("date").alias("_date"), landing.csv_line(normalized).alias("value"))
    header = batches.select(*named, F.lit("").alias("_date"), F.lit(landing.LANDING_HEADER).alias("value"))
    write_batches(lines.unionByName(header), named, ["_date", "value"], f"{landing_root}/files", text=True)
    _write_snapshots(normalized.select("batch_id", *RAW_COLUMNS), batches, named, f"{landing_root}/snapshots")


def _write_snapshots(rows: DataFrame, batches: DataFrame, named: list[str], path: str) -> None:
    """Replace the snapshot of every one of ``batches`` by its ``rows``, also where it has none.

    A file is only replaced when something is written to it, so each batch gets one marker row that readers skip.
    """
    markers = batches.select(*named).distinct().withColumn("marker", F.lit(True))
    write_batches(rows.withColumn("marker", F.lit(False)).unionByName(markers, allowMissingColumns=True), named, [], path)


# Landed-file replay: batch and streaming share this.

def ensure_raw(store: TableStore) -> None:
    """Create the raw table, empty, when it is missing."""
    store.create_if_missing("raw", RAW_STORED)


LOG_SCHEMA = T.StructType([T.StructField("request_id", T.LongType()),
                           T.StructField("line_no", T.IntegerType()),
                           T.StructField("line", T.StringType())])
FILES_PER_BUCKET = 1000


def _log_bucket() -> Column:
    """Partition of a landed line: files with neighbouring request ids share one, which bounds its size."""
    return F.coalesce(F.floor(F.col("request_id") / FILES_PER_BUCKET).cast("string"), F.lit("none"))


def _log_buckets(lines: DataFrame) -> list[str]:
    return sorted(r[0] for r in lines.select(_log_bucket().alias("bucket")).distinct().collect())


# Verdict of every file seen, with its request's ticker, range and apply key
# (NULL for a file without a request), so replays need no other table.
STATUS_SCHEMA = T.StructType([T.StructField("request_id", T.LongType()),
                              T.StructField("loads", T.BooleanType()),
                              T.StructField("first_bad_line", T.IntegerType()),
                              T.StructField("ticker", T.StringType()),
                              T.StructField("range_start", T.DateType()),
                              T.StructField("range_end", T.DateType()),
                              T.StructField("apply_order", T.DecimalType(38, 0))])
LANDED_ROWS = T.StructType([T.StructField("request_id", T.LongType())] + RAW_STORED.fields)


def _status_bucket() -> Column:
    """Partition of a verdict: that of its file's lines, or the month or so of what the library applied itself."""
    month = F.floor(F.col("apply_order").cast("double") / (1e20 * 30 * 86400 * 1e6)).cast("string")
    return F.when(F.col("request_id") < 0, F.concat(F.lit("own-"), month)).otherwise(_log_bucket())


def _record_verdicts(store: TableStore, verdicts: DataFrame) -> bool:
    """Add verdicts, replacing those of the same files, and tell whether there were any.

    Only the parts of the status table that hold these files are read and rewritten.
    """
    if store.partitions("file_status") and not _partitioned(store, "file_status"):
        store.publish("file_status", store.read("file_status"), _status_bucket())
    verdicts = cut_lineage(verdicts)
    buckets = sorted(r[0] for r in verdicts.select(_status_bucket().alias("b")).distinct().collect())
    there = store.read("file_status", buckets)
    seen = not there.join(verdicts, "request_id", "left_semi").isEmpty()
    kept = there.join(verdicts.select("request_id"), "request_id", "left_anti")
    store.replace_partitions("file_status", kept.unionByName(verdicts), _status_bucket(), buckets)
    return seen


def _ensure_partitioned_raw(store: TableStore) -> None:
    """Rewrite an attached, unpartitioned raw table once into month partitions.

    Every date text is checked on the way, so an invalid one fails the job.
    """
    if store.exists("raw") and not _partitioned(store, "raw") and store.partitions("raw"):
        store.publish("raw", _with_checked_dates(store.read("raw")), month_of_text())


def _with_checked_dates(raw: DataFrame) -> DataFrame:
    """``raw`` unchanged; a date text that is not a real date fails the job."""
    valid = parse_iso_date("date", "stored date").isNotNull() | F.col("date").isNull()
    return raw.withColumn("date", F.when(valid, F.col("date")))


def _ensure_partitioned_base(store: TableStore) -> None:
    """Split an unpartitioned base into months once, so later batches read only their months."""
    if store.partitions("raw_base") and not _partitioned(store, "raw_base"):
        store.publish("raw_base", store.read("raw_base"), month_of_text())


def _keyed_requests(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", "ticker", "range_start", "range_end",
                           landing.apply_order("requested_at", "request_id").alias("apply_order"))


def _verdicts(checked: DataFrame, keyed: DataFrame) -> DataFrame:
    """One status row per checked file, with its request's ticker, range and apply key."""
    verdicts = checked.groupBy("request_id").agg(F.first("loads").alias("loads"),
                                                F.min("first_bad_line").alias("first_bad_line"))
    return verdicts.join(keyed, "request_id", "left").select(*STATUS_SCHEMA.fieldNames())


def _applied(store: TableStore) -> DataFrame:
    """Requests whose file loads, with ticker, range and apply key, from the status table."""
    return (store.read("file_status").where(F.col("loads") & F.col("ticker").isNotNull())
            .select("request_id", "ticker", "range_start", "range_end", "apply_order"))


def _first_replay(store: TableStore, requests: DataFrame, lines: DataFrame) -> dict:
    """Replay the first landed lines a store receives, with every key recomputed at once.

    Nothing is logged yet, so every ``(ticker, day)`` may change: the raw store
    is computed in closed form from its current rows and all loadable files
    and published with one write, next to the log, the verdicts and the parsed
    rows that later batches build on.
    """
    if not store.exists("raw_base"):
        store.alias("raw_base", "raw")
    distinct = cut_lineage(lines.select("request_id", "line_no", "line").distinct())
    checked = cut_lineage(landing.validated_lines(distinct))
    keyed = _keyed_requests(requests)
    store.publish("file_status", _verdicts(checked, keyed), _status_bucket())
    applied = _applied(store)
    rows = (landing._typed(checked.where(F.col("loads") & (F.col("line_no") > 0)))
            .join(applied.select("request_id", "apply_order"), "request_id")
            .select("request_id", *RAW_STORED.fieldNames()))
    store.publish("landed_rows", rows, month_of_text())
    landed = store.read("landed_rows").select("request_id", *RAW_COLUMNS)
    replayed = ranges.replace_ranges(store.read("raw_base"), applied, landed)
    store.publish("raw", replayed.select(*RAW_STORED.fieldNames()), month_of_text())
    # Logged last: after a stop at any step before, the lines still count as new.
    store.publish("landing_log", distinct, _log_bucket())
    return {"files": store.read("file_status").count()}


def apply_landed_lines(store: TableStore, requests: DataFrame, new_lines: DataFrame) -> dict:
    """Apply newly arrived landed lines to the raw store, as if every file came in order.

    The raw store always equals the replay, in ``(requested_at, request_id)``
    order, of every loadable file received so far onto ``raw_base``. Each
    call checks only the files that received new lines, on all their lines
    so far, so a file cut across batches is checked whole and a line received
    twice is ignored. Only the ``(ticker, day)`` keys those files can change
    are recomputed: the days their requests cover and the days of their old
    and new rows. Only the month partitions holding such keys are read and
    rewritten, and only the log's buckets that hold those files. Returns the
    number of files checked.
    """
    ensure_raw(store)
    if not store.exists("landing_log"):
        return _first_replay(store, requests, new_lines)
    _prepare_incremental(store)

    received = cut_lineage(new_lines.select("request_id", "line_no", "line").distinct())
    log = store.read("landing_log", _log_buckets(received))
    incoming = cut_lineage(received.join(log.select("request_id", "line_no"), ["request_id", "line_no"], "left_anti"))
    arrived = cut_lineage(incoming.select("request_id").distinct())
    if arrived.isEmpty():
        return {"files": 0}

    checked = cut_lineage(landing.validated_lines(
        log.join(arrived, "request_id", "left_semi").unionByName(incoming)))
    keyed = _keyed_requests(requests)
    seen = _record_verdicts(store, _verdicts(checked, keyed.join(arrived, "request_id", "left_semi")))

    arrived_rows = (landing._typed(checked.where(F.col("loads") & (F.col("line_no") > 0)))
                    .join(keyed.select("request_id", "apply_order"), "request_id")
                    .select("request_id", *RAW_STORED.fieldNames()))
    _recompute_touched(store, arrived, keyed.join(arrived, "request_id"), arrived_rows, seen)
    # Logged last: after a stop at any step before, the lines still count as new.
    buckets = _log_buckets(arrived)
    store.replace_partitions("landing_log", store.read("landing_log", buckets).unionByName(incoming), _log_bucket(), buckets)
    return {"files": checked.select("request_id").distinct().count()}


def _prepare_incremental(store: TableStore) -> None:
    _ensure_partitioned_raw(store)
    if not store.exists("raw_base"):
        store.alias("raw_base", "raw")
    _ensure_partitioned_base(store)
    store.create_if_missing("file_status", STATUS_SCHEMA)
    store.create_if_missing("landed_rows", LANDED_ROWS)


def _recompute_touched(store: TableStore, arrived: DataFrame, arrived_requests: DataFrame, arrived_rows: DataFrame,
                       seen: bool = True, final: bool = False, unrecorded: bool = False) -> None:
    """Rewrite the raw store at the keys that newly applied or re-checked files can change.

    ``arrived`` lists the request ids whose files changed, ``arrived_requests``
    their ticker, range and apply key, and ``arrived_rows`` the rows of those
    that load. The status table must already hold their verdicts, unless they are ``unrecorded``.
    ``seen`` says whether any of them may have rows from before. ``final`` requests
    are never taken back, so rows that they replace are dropped for good.
    """
    old_rows = store.read("landed_rows").join(arrived, "request_id", "left_semi") if seen else arrived_rows.limit(0)

    def day_keys(df: DataFrame) -> DataFrame:
        return df.select("ticker", F.to_date("date").alias("_day")).where(F.col("_day").isNotNull())

    touched = cut_lineage(
        provider.request_days(arrived_requests).select("ticker", F.col("day").alias("_day"))
        .unionByName(day_keys(arrived_rows)).unionByName(day_keys(old_rows)).distinct()).hint("merge")
    summary = touched.agg(F.min("_day").alias("lo"), F.max("_day").alias("hi"),
                          F.collect_set(month_of_day("_day")).alias("months")).first()
    months = sorted(set(summary["months"] or []) | {NO_DATE})

    # Parsed rows of every loadable file, kept by month for the touched months.
    landed = (store.read("landed_rows", months).join(arrived, "request_id", "left_anti")
              .unionByName(arrived_rows))
    if final:
        replaced = provider.request_days(arrived_requests).select(
            "ticker", F.col("day").cast("string").alias("date"), F.col("apply_order").alias("_by"))
        landed = (landed.join(replaced.hint("merge"), ["ticker", "date"], "left").where("_by IS NULL OR apply_order >= _by")
                  .select(*LANDED_ROWS.fieldNames()))
    store.replace_partitions("landed_rows", landed, month_of_text(), months)
    # A step that stopped before it was recorded may have left rows; they count only once it is repeated.
    recorded = store.read("file_status").where("request_id < 0").select("request_id").unionByName(arrived)
    landed = store.read("landed_rows", months)
    landed = landed.where("request_id >= 0").unionByName(
        landed.where("request_id < 0").join(recorded, "request_id", "left_semi"))

    orders = arrived_requests.select("apply_order")
    current = store.read("raw", months).withColumn("_day", F.to_date("date"))
    untouched = (current.join(touched, ["ticker", "_day"], "left_anti")
                 .join(orders, "apply_order", "left_anti").drop("_day"))
    base = store.read("raw_base", months).withColumn("_day", F.to_date("date"))
    from_files = landed.withColumn("_day", F.to_date("date"))
    candidates = (base.join(touched, ["ticker", "_day"], "left_semi")
                  .unionByName(from_files.join(touched, ["ticker", "_day"], "left_semi").drop("request_id"))
                  .unionByName(from_files.where(F.col("_day").isNull())
                               .join(arrived, "request_id", "left_semi").drop("request_id")))
    if summary["lo"] is not None:
        applied = _applied(store)
        if unrecorded:
            applied = applied.unionByName(arrived_requests.select(*applied.columns))
        nearby = (applied.where((F.col("range_start") <= F.lit(summary["hi"]))
                                        & (F.col("range_end") > F.lit(summary["lo"])))
                  .join(touched.select("ticker").distinct(), "ticker", "left_semi"))
        cover = last_cover(nearby).join(touched, ["ticker", "_day"], "left_semi").hint("merge")
    else:
        cover = touched.select("ticker", "_day", F.lit(None).cast("decimal(38,0)").alias("_last")).limit(0)
    survives = F.col("_last").isNull() | (F.col("apply_order") >= F.col("_last"))
    recomputed = (candidates.join(cover, ["ticker", "_day"], "left")
                  .where(F.coalesce(survives, F.lit(False))).select(*RAW_STORED.fieldNames()))
    store.replace_partitions("raw", untouched.unionByName(recomputed), month_of_text(), months)


def raw_range_replace(store: TableStore, requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Apply landed files to the raw store in request order; rerunning changes nothing."""
    apply_landed_lines(store, requests, lines)
    return store.read("raw").select(*RAW_COLUMNS)


def rebuild_from_landing(store: TableStore, requests: DataFrame, lines: DataFrame, start, end) -> DataFrame:
    """Replay all landed files into raw, restage ``[start, end]`` and recompute the mart."""
    raw_range_replace(store, requests, lines)
    return build_mart(store, start, end)


# Publishing the report.

def report_range_clear(store: TableStore, lo: str, hi: str) -> DataFrame:
    """Remove report rows whose date text lies in ``[lo, hi]``; with no such row, write nothing.

    Dates compare as displayed text, so a date written another way is kept.
    """
    store.create_if_missing("report", REPORT)
    current = store.read("report").select(*METRIC_COLUMNS)
    in_range = F.coalesce(F.col("report_date").between(F.lit(lo), F.lit(hi)), F.lit(False))
    if not current.where(in_range).isEmpty():
        store.publish("report", report.report_range_clear(current, lo, hi))
    return store.read("report").select(*METRIC_COLUMNS)


def report_refresh(store: TableStore, lo: str, hi: str) -> DataFrame:
    """Clear ``[lo, hi]`` from the text report, refill it from the mart and publish it sorted.

    The new report is written in full to new files and swapped in, so kept
    rows are never overwritten by new ones and readers see one report.
    """
    _publish_report(store, lo, hi)
    return report_rows(store)


def _publish_report(store: TableStore, lo: str, hi: str) -> None:
    store.create_if_missing("report", REPORT)
    old = store.read("report").select(*METRIC_COLUMNS)
    rows = report.refreshed_report_rows(old, store.read("mart"), lo, hi)
    ordered = rows.orderBy(*[F.asc_nulls_last(c) for c in METRIC_COLUMNS])
    store.publish("report", ordered)


def report_rows(store: TableStore) -> DataFrame:
    """The published report with ``row_no`` in ticker, date and cell order."""
    published = store.read("report").select(*METRIC_COLUMNS)
    return report.number_rows(published, [F.asc_nulls_last(c) for c in METRIC_COLUMNS])


def report_write(store: TableStore, lo, hi, path: str) -> DataFrame:
    """Write a date range of the mart as a sorted CSV report with the mart's column names."""
    rows = report.as_report_text(report.report_interval_filter(store.read("mart"), lo, hi))
    rows.orderBy(*report.mart_order()).write.options(quoteAll=True, **EXACT_CSV).csv(path)
    reread = store.spark.read.schema(REPORT).options(multiLine=True, **EXACT_CSV).csv(path)
    reread = reread.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in METRIC_COLUMNS])
    return report.number_rows(reread, [F.asc_nulls_last("ticker"), F.asc_nulls_last("report_date")])


def daily_run(store: TableStore, universe: DataFrame, provider_history: DataFrame, day,
              landing_root: str | None = None) -> DataFrame:
    """One scheduled run for ``day``: ingest as of the next day, stage ``[day, day + 1]``,
    bring the mart up to date and refresh that interval of the report. Steps run in order and a
    failing step stops the run."""
    _run_day(store, universe, provider_history, _as_date(day), landing_root)
    return report_rows(store)


def _run_day(store: TableStore, universe: DataFrame, provider_history: DataFrame, day: dt.date, landing_root: str | None) -> None:
    nxt = day + dt.timedelta(days=1)
    ingest_quotes(store, universe, provider_history, nxt, landing_root)
    stage_interval(store, day, nxt)
    refresh_mart(store)
    _publish_report(store, day.isoformat(), nxt.isoformat())


def scheduled_catch_up(store: TableStore, universe: DataFrame, provider_history: DataFrame,
                       first, last, landing_root: str | None = None) -> DataFrame:
    """Run the steps of ``daily_run`` for every day from ``first`` to ``last`` in order.

    The report is read back and numbered once, after the last day. Each finished day is recorded in ``runs``; a restarted catch-up skips the
    days already done and resumes at the first day that did not finish.
    """
    first, last = _as_date(first), _as_date(last)
    schema = T.StructType([T.StructField("day", T.DateType())])
    store.create_if_missing("runs", schema)
    done = {r[0] for r in store.read("runs").collect()}
    day = first
    while day <= last:
        if day not in done:
            _run_day(store, universe, provider_history, day, landing_root)
            runs = store.read("runs").unionByName(store.spark.createDataFrame([(day,)], schema))
            store.publish("runs", runs.coalesce(1))
            done.add(day)
        day += dt.timedelta(days=1)
    return report_rows(store)


# Single-step jobs over the raw store and the landing area.

def _own_id(*parts: Column | str) -> Column:
    """A request id for what the library applies itself; negative, since given ids are positive."""
    return (-(F.xxhash64(*parts).bitwiseAND(F.lit(0x3FFFFFFFFFFFFFFF))) - 1).cast("bigint")


def _next_order(store: TableStore) -> str:
    """An apply key after those of all requests applied so far; it has too many digits for an integer column."""
    return str(int(store.read("file_status").agg(F.max("apply_order")).first()[0] or 0) + 1)


def _apply_own_step(store: TableStore, ranged: DataFrame, rows: DataFrame) -> None:
    """Delete the ranges of ``ranged`` and add ``rows``, as the latest step of a store that replays landed files.

    The step is recorded last. If it stops before, running it again takes the same place in the order
    and replaces what it left, so nothing is applied twice.
    """
    _prepare_incremental(store)
    order = _next_order(store)
    key = F.lit(order).cast("decimal(38,0)").alias("apply_order")
    step = _own_id(F.lit(order)).alias("request_id")
    # One entry stands for the step and its rows, the others for the ranges it deletes.
    entry = store.spark.range(1).select(step, *(F.lit(None).cast(t).alias(c) for c, t in (
        ("ticker", "string"), ("range_start", "date"), ("range_end", "date"))), key)
    requests = cut_lineage(entry.unionByName(ranged.select(
        _own_id(F.lit(order), "ticker", "range_start", "range_end").alias("request_id"), "ticker", "range_start", "range_end", key)))
    added = cut_lineage(rows.select(step, *RAW_COLUMNS, key))
    _recompute_touched(store, requests.select("request_id"), requests, added, unrecorded=True)
    _record_verdicts(store, requests.select("request_id", F.lit(True).alias("loads"), F.lit(None).cast("int").alias("first_bad_line"),
                                            "ticker", "range_start", "range_end", "apply_order"))


def raw_range_delete(store: TableStore, requests: DataFrame) -> DataFrame:
    """Remove the raw rows each request's range covers, both ends inclusive.

    Only the months that the ranges meet are rewritten, with one manifest swap; deleting twice
    equals deleting once. Every stored date text is checked. In a store that replays landed
    files the delete takes its place in their order, so a late file does not bring rows back.
    """
    ensure_raw(store)
    _ensure_partitioned_raw(store)
    ranged = requests.select("ticker", "range_start", "range_end").where("range_start <= range_end").distinct()
    if store.exists("landing_log"):
        _apply_own_step(store, ranged.withColumn("range_end", F.date_add("range_end", 1)), store.spark.createDataFrame([], RAW))
    else:
        covered = provider.request_days(ranged, end_inclusive=True).select("ticker", F.col("day").cast("string").alias("date")).distinct()
        met = F.sequence(F.trunc("range_start", "month"), F.col("range_end"), F.expr("INTERVAL 1 MONTH"))
        months = sorted(r[0] for r in ranged.select(F.explode(met).alias("day")).select(month_of_day("day")).distinct().collect())
        if months:
            store.replace_partitions("raw", store.read("raw", months).join(covered.hint("merge"), ["ticker", "date"], "left_anti")
                                     .select(*RAW_STORED.fieldNames()), month_of_text(), months)
    return store.read("raw").select(*RAW_COLUMNS)


def _append_rows(store: TableStore, rows: DataFrame) -> None:
    """Add ``rows`` to the raw store, all or none; only the months that receive some are rewritten."""
    if store.exists("landing_log"):
        _apply_own_step(store, store.spark.createDataFrame([], "ticker string, range_start date, range_end date"), rows)
        return
    added = cut_lineage(rows.select(*RAW_COLUMNS, F.lit(None).cast("decimal(38,0)").alias("apply_order")))
    months = sorted(r[0] for r in added.select(month_of_text().alias("m")).distinct().collect())
    if months:
        store.replace_partitions("raw", store.read("raw", months).unionByName(added), month_of_text(), months)


def raw_append(store: TableStore, lines: DataFrame) -> DataFrame:
    """Append every loadable landed file to the raw store; nothing is removed.

    Stored date texts are checked the first time. In a store that replays landed files the rows take
    their place in the files' order. A run that stopped can be repeated without doubling rows.
    """
    ensure_raw(store)
    _ensure_partitioned_raw(store)
    _append_rows(store, landing.landing_csv_read(lines))
    return store.read("raw").select(*RAW_COLUMNS)


def raw_gap_repair(store: TableStore, universe: DataFrame, provider_history: DataFrame) -> DataFrame:
    """Add every trading day of active tickers that the provider has and the raw store lacks.

    Returns the added rows with the first and last day of the gap each fills. Stored rows stay as they
    are, and a second run adds nothing.
    """
    ensure_raw(store)
    _ensure_partitioned_raw(store)
    missing = cut_lineage(provider.missing_bars(universe, provider_history, store.read("raw")))
    _append_rows(store, missing)
    return missing


def write_batch_snapshots(requests: DataFrame, lines: DataFrame, root: str) -> None:
    """Recreate one snapshot folder per batch id from its latest landed file.

    ``<root>/snapshots/batch_id=<id>`` holds the rows, none if the latest file does
    not load; ``<root>/snapshot_index`` lists every batch with its number of rows.
    """
    latest = cut_lineage(ranges.latest_batches(requests, lines))
    _write_snapshots(ranges.batch_snapshot(requests, lines, latest), latest, ["batch_id"], f"{root}/snapshots")
    latest.write.mode("overwrite").parquet(f"{root}/snapshot_index")


def read_batch_snapshots(spark, root: str) -> DataFrame:
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW.fields)
    return read_batches(spark, f"{root}/snapshots", f"{schema}, marker boolean").where("NOT marker").drop("marker")


def write_landing_files(lines: DataFrame, root: str) -> None:
    """Write each batch's landed text as one file ``<root>/files/batch_id=<id>/part-*``.

    ``lines`` holds ``batch_id, line_no, line``; a file of the same batch id
    is replaced, others stay.
    """
    text = lines.select("batch_id", F.col("line_no").alias("_line_no"), F.col("line").alias("value"))
    write_batches(text, ["batch_id"], ["_line_no"], f"{root}/files", text=True)
