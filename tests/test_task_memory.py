import datetime as dt
import re
from decimal import Decimal
from barsmith.operators.revisions import bar_revisions
from barsmith.sources.provider import request_days

FIRST = dt.date(2020, 1, 1)


def made_up_requests(spark):
    rows = [(i, f"T{i}", FIRST, FIRST + dt.timedelta(500), Decimal(i)) for i in range(400)]
    return spark.createDataFrame(rows, "request_id bigint, ticker string, range_start date, range_end date, apply_order decimal(38,0)").coalesce(1)


def test_days_of_many_requests_are_spread_over_tasks(spark):
    sizes = request_days(made_up_requests(spark)).select("ticker").rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(sizes) == 400 * 500 and max(sizes) < sum(sizes) / 2


def test_versions_read_the_landed_lines_once(spark):
    requests = made_up_requests(spark).selectExpr("request_id", "ticker", "range_start", "range_end", "timestamp'2024-01-01' AS requested_at")
    lines = spark.createDataFrame([(1, 0, "header")], "request_id bigint, line_no int, line string")
    plan = bar_revisions(requests, lines)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Scan ExistingRDD\[request_id#\w+,line_no#", plan)) == 1
