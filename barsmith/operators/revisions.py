"""What the landed extractions said about each day, and which of them have to be repeated.

Requests cover ranges of days. As in the replay, ranges become one row for each ticker and day, so
a busy ticker spreads over its days, and every question about order is answered within one ticker's day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.naming import batch_id
from barsmith.functions.prices import round_cents
from barsmith.operators.metrics import LONG_WIDTH, SHORT_WIDTH, dod_delta, trailing_mean
from barsmith.schemas import METRIC_COLUMNS
from barsmith.session import cut_lineage
from barsmith.sources.landing import apply_order, file_verdicts, loaded_lines
from barsmith.sources.provider import request_days

VALUES = ["open", "high", "low", "close", "volume"]


def _judged_requests(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Requests with their place in the apply order and whether their file exists and ``loads``."""
    verdicts = file_verdicts(lines).select("request_id", F.col("first_bad_line").isNull().alias("loads"))
    return (requests.select("request_id", "ticker", "range_start", "range_end", "requested_at",
                            apply_order("requested_at", "request_id").alias("apply_order"))
            .join(verdicts, "request_id", "left").withColumn("loads", F.coalesce("loads", F.lit(False))))


def bar_revisions(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Every version of every daily bar with the time from which and until which it stood.

    Each request whose file loads states the bars of its ticker's days in its range; of several lines for a day
    the last counts, and a day without a line is withdrawn. A version begins when a bar appears
    or one of its numbers changes, and ends at the next version or withdrawal.
    """
    asked = requests.select("request_id", F.col("ticker").alias("_asked"), "range_start", "range_end", "requested_at")
    # A file's first line also states every day of the request's range, so the lines are read and joined once.
    rows = loaded_lines(lines).withColumn("_first", F.col("line_no") == F.min("line_no").over(Window.partitionBy("request_id")))
    stated = F.when(F.col("_first") & (F.col("range_start") < F.col("range_end")), F.sequence("range_start", F.date_sub("range_end", 1)))
    own_day = F.array(F.lit(None).cast("date"))
    bar = F.struct("line_no", *VALUES)
    own = F.to_date("date")
    asked_for = (F.col("ticker") == F.col("_asked")) & (own >= F.col("range_start")) & (own < F.col("range_end"))
    # One shuffle by ticker and day serves the grouping and all windows.
    day, order = ["ticker", "report_date"], ["requested_at", "request_id"]
    events = (rows.join(asked, "request_id")
              .select("*", F.explode(F.coalesce(F.concat(own_day, stated), own_day)).alias("_stated"))
              .where(F.col("_stated").isNotNull() | asked_for)
              .select(F.col("_asked").alias("ticker"), F.coalesce("_stated", own).alias("report_date"), *order,
                      F.when(F.col("_stated").isNull(), bar).alias("bar"))
              .repartition(*day).groupBy(*day, *order).agg(F.max("bar").alias("bar")))
    in_order = Window.partitionBy(*day).orderBy(*order)
    state = F.struct(F.col("bar").isNull().alias("gone"), *(F.col("bar")[v].alias(v) for v in VALUES))
    events = events.withColumn("state", state).withColumn("before", F.lag("state").over(in_order))
    # The first event changes something only if it brings a bar.
    changed = F.when(F.col("before").isNull(), ~F.col("state.gone")).otherwise(~F.col("state").eqNullSafe(F.col("before")))
    turns = events.where(changed).withColumn("known_until", F.lead("requested_at").over(in_order))
    return turns.where("NOT state.gone").select(
        *day, F.row_number().over(in_order).alias("version"), F.col("requested_at").alias("known_from"), "known_until",
        *(F.col("state")[v].alias(v) for v in VALUES))


def mart_revisions(versions: DataFrame) -> DataFrame:
    """Every version of every mart row, from the bars' ``versions`` that :func:`bar_revisions` gives.

    At each instant at which one of a ticker's bars changes, the metrics are computed over the bars that stand then, and
    successive instants at which a day's values stay the same become one row. The bars of one instant form a group
    of their own, so a ticker with many requests spreads over them.
    """
    standing = (versions.where("known_until IS NULL OR known_until > known_from")
                .select("ticker", "report_date", "known_from", "known_until", round_cents("close").alias("close_price")))
    standing = cut_lineage(standing)
    by_time, whole = Window.partitionBy("ticker").orderBy("since"), Window.partitionBy("ticker")
    instants = (standing.select("ticker", F.explode(F.array("known_from", "known_until")).alias("since")).where("since IS NOT NULL").distinct()
                .select("ticker", "since", F.lead("since").over(by_time).alias("till"),
                        (F.count(F.lit(1)).over(whole) - F.row_number().over(by_time)).alias("later")))
    # The window leaves a ticker's instants together and in order, so their numbers follow each other.
    instants = cut_lineage(instants.withColumn("instant", F.monotonically_increasing_id()))
    begins = instants.select("ticker", F.col("since").alias("known_from"), F.col("instant").alias("_first"), "later")
    ends = instants.select("ticker", F.col("since").alias("known_until"), F.col("instant").alias("_end"))
    # A few versions become many rows, which take little space but long to compute, so both are dealt to many tasks.
    tasks = int(versions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last = F.coalesce(F.col("_end") - 1, F.col("_first") + F.col("later"))
    # The metrics' windows run over ``ticker``; here that is the number of a ticker's instant.
    moments = (standing.join(begins, ["ticker", "known_from"]).join(ends, ["ticker", "known_until"], "left")
               .select("report_date", "close_price", "_first", last.alias("_last")).repartition(tasks)
               .select(F.explode(F.sequence("_first", "_last")).alias("ticker"), "report_date", "close_price").repartition(tasks, "ticker"))
    values = METRIC_COLUMNS[2:]
    known = moments.select("ticker", "report_date", "close_price", *(m.alias(name) for m, name in zip(
        [dod_delta(), trailing_mean(SHORT_WIDTH), trailing_mean(LONG_WIDTH)], values[1:])))
    # Joined by the column that the rows are already dealt and sorted by.
    times = instants.select(F.col("instant").alias("ticker"), F.col("ticker").alias("_name"), "since", "till").hint("merge")
    known = known.join(times, "ticker").drop("ticker").withColumnRenamed("_name", "ticker")
    in_order = Window.partitionBy("ticker", "report_date").orderBy("since")
    goes_on = F.struct("since", *values).eqNullSafe(F.lag(F.struct("till", *values)).over(in_order))
    every = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = known.select("ticker", "report_date", "since", *values, (~goes_on).alias("_begins"),
                        F.lag("till").over(in_order).alias("_before"), F.last("till").over(every).alias("_end")).where("_begins")
    # A run lasts until the row before the next run ends, the last one until the last row does.
    return runs.select("ticker", "report_date", F.col("since").alias("known_from"),
                       F.coalesce(F.lead("_before").over(in_order), "_end").alias("known_until"), *values)


def refetch_plan(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """The ranges to fetch again because their files were lost or rejected and no later file covers them.

    One row per ticker and longest run of such calendar days; ``failed_requests`` counts the requests behind it.
    """
    judged = _judged_requests(requests, lines)
    days = request_days(judged).select("ticker", "day", "request_id", "apply_order", "loads")
    latest = (days.where("loads").groupBy("ticker", "day").agg(F.max("apply_order").alias("latest")))
    due = (days.where("NOT loads").join(latest, ["ticker", "day"], "left")
           .where("latest IS NULL OR apply_order > latest"))
    # Successive days keep the same distance to their number.
    run = F.date_sub("day", F.dense_rank().over(Window.partitionBy("ticker").orderBy("day")))
    runs = (due.withColumn("_run", run).groupBy("ticker", "_run", "request_id").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
            .groupBy("ticker", "_run").agg(F.min("lo").alias("range_start"), F.date_add(F.max("hi"), 1).alias("range_end"),
                                           F.count(F.lit(1)).alias("failed_requests")))
    return runs.select("ticker", "range_start", "range_end", "failed_requests",
                       batch_id("ticker", "range_start", "range_end").alias("batch_id"))
