"""Keeping the mart in step with the staged table.

The mart's manifest names the version of the staged table it was computed from. Comparing that
version with the live one tells which months changed, whichever job changed them, also
after a stop. ``staged_days`` holds how many days each ticker has in each month, so the 51
rows before and after a change are found without reading the months between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators import metrics
from barsmith.plans.months import NO_DATE, month_of_day
from barsmith.plans.store import TableStore
from barsmith.schemas import STAGED_COLUMNS
from barsmith.session import cut_lineage

REACH = metrics.LONG_WIDTH  # rows before a row that its metrics depend on


def rebuild_mart(store: TableStore) -> DataFrame:
    """Rewrite the mart in full from the whole staged history of every ticker."""
    source = store.version("staged")
    mart = metrics.mart(metrics.closing_metrics(store.read("staged", version=source)))
    store.publish("mart", mart, month_of_day(), notes={"staged": source})
    return store.read("mart")


def _changed_months(store: TableStore, before: int, now: int) -> list[str] | None:
    """Staged months whose files differ between two versions; None if they cannot be compared by month."""
    old, new = store.partitions("staged", before), store.partitions("staged", now)
    months = sorted(m for m in {*old, *new} if old.get(m) != new.get(m))
    return None if "all" in months or NO_DATE in months else months


def _day_counts(staged: DataFrame) -> DataFrame:
    """Days of each ticker in each month, and whether two different rows share one of them."""
    return metrics.daily_rows(staged).groupBy("ticker", month_of_day().alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.max("conflict").alias("conflict"))


def _counts_at(store: TableStore, version: int) -> DataFrame:
    """``staged_days`` as of a version of the staged table, brought there from wherever it is."""
    known = store.notes("staged_days").get("staged") if store.exists("staged_days") else None
    months = _changed_months(store, known, version) if known else None
    if months is None:
        store.publish("staged_days", _day_counts(store.read("staged", version=version)), F.col("month"), notes={"staged": version})
    elif months:
        store.replace_partitions("staged_days", _day_counts(store.read("staged", months, version)), F.col("month"), months,
                                 notes={"staged": version})
    return store.read("staged_days")


def refresh_mart(store: TableStore) -> DataFrame:
    """Bring the mart to where :func:`rebuild_mart` would, recomputing only what changed staged rows can affect.

    That is, for each ticker, its rows from the first changed day to the 51st row after the last, or all of
    them if it gained or lost its only conflicting dates. Other months are neither read nor written.
    """
    now = store.version("staged")
    before = store.notes("mart").get("staged") if store.exists("mart") else None
    months = _changed_months(store, before, now) if before else None
    if months is None:
        return rebuild_mart(store)
    if not months:
        return store.read("mart")

    old_counts = _counts_at(store, before)
    fresh_counts = cut_lineage(_day_counts(store.read("staged", months, now)))
    counts = old_counts.where(~F.col("month").isin(months)).unionByName(fresh_counts)
    signed = [store.read("staged", months, v).select(*STAGED_COLUMNS, F.lit(n).alias("_n")) for v, n in ((before, -1), (now, 1))]
    changed = (signed[0].unionByName(signed[1]).groupBy(*STAGED_COLUMNS).agg(F.sum("_n").alias("_n")).where("_n <> 0")
               .groupBy("ticker").agg(F.min("report_date").alias("lo"), F.max("report_date").alias("hi")))
    rejected = lambda c, name: c.where("conflict").select("ticker", F.lit(True).alias(name)).distinct()
    changed = (changed.join(rejected(old_counts, "_was"), "ticker", "left").join(rejected(counts, "_is"), "ticker", "left")
               .where("_was IS NULL OR _is IS NULL").withColumn("_whole", F.coalesce("_was", "_is", F.lit(False))))

    # Every month of a changed ticker, with the days between it and the changed ones.
    by_month = Window.partitionBy("ticker").orderBy("month")
    held = counts.select("ticker", "month", "days").unionByName(old_counts.select("ticker", "month", F.lit(0).alias("days")))
    held = (held.groupBy("ticker", "month").agg(F.sum("days").alias("days")).join(changed, "ticker")
            .withColumns({"first": F.when(~F.col("_whole"), month_of_day("lo")), "last": F.when(~F.col("_whole"), month_of_day("hi"))}))
    earlier = F.sum(F.when(F.col("month") < F.col("first"), F.col("days"))).over(by_month.rowsBetween(1, Window.unboundedFollowing))
    later = F.sum(F.when(F.col("month") > F.col("last"), F.col("days"))).over(by_month.rowsBetween(Window.unboundedPreceding, -1))
    held = held.withColumns({"_earlier": F.coalesce(earlier, F.lit(0)), "_later": F.coalesce(later, F.lit(0))})
    needed = cut_lineage(
        held.where(F.col("_whole") | ((F.col("month") >= F.col("first")) | (F.col("_earlier") < REACH))
                   & ((F.col("month") <= F.col("last")) | (F.col("_later") < REACH)))
        .select("ticker", "month", "lo", "_is", (F.col("_whole") | (F.col("month") >= F.col("first"))).alias("rewritten"), "_whole"))

    plan = needed.groupBy("month").agg(F.max("rewritten").alias("rewritten")).collect()
    rewritten = sorted(r.month for r in plan if r.rewritten)
    rows = (store.read("staged", [r.month for r in plan], now).withColumn("month", month_of_day())
            .join(needed.where("_is IS NULL").select("ticker", "month"), ["ticker", "month"], "left_semi"))
    redone = needed.where("rewritten").select("ticker", "month", F.when(~F.col("_whole"), F.col("lo")).alias("lo"))
    from_lo = F.col("lo").isNull() | (F.col("report_date") >= F.col("lo"))
    fresh = (metrics.mart(metrics.closing_metrics(rows)).withColumn("month", month_of_day())
             .join(redone, ["ticker", "month"]).where(from_lo))
    kept = (store.read("mart", rewritten).withColumn("month", month_of_day())
            .join(redone.withColumn("_redone", F.lit(True)), ["ticker", "month"], "left")
            .where(F.col("_redone").isNull() | ~from_lo))
    mart = metrics.mart(kept).unionByName(metrics.mart(fresh))
    store.replace_partitions("mart", mart, month_of_day(), rewritten, notes={"staged": now})
    store.replace_partitions("staged_days", fresh_counts, F.col("month"), months, notes={"staged": now})
    return store.read("mart")
