import os

from pyspark.sql import functions as F

from barsmith.plans import jobs
from barsmith.sources.batch_files import read_batch_lines, read_batches, write_batches


def test_each_batch_is_one_file_with_its_lines_in_order(spark, tmp_path):
    # Both sides are already dealt by batch, with sizes that adaptive execution gathers differently.
    head = spark.range(300).select(F.concat(F.lit("B"), "id").alias("batch_id"), F.lit(0).alias("line_no"), F.lit("head").alias("line"))
    data = (spark.range(60000).select(F.concat(F.lit("B"), F.col("id") % 300).alias("batch_id"), (F.col("id") / 300).cast("int").alias("n"))
            .selectExpr("batch_id", "row_number() OVER (PARTITION BY batch_id ORDER BY n) AS line_no", "repeat(n, 20) AS line"))
    lines = head.groupBy("batch_id").agg(F.min("line_no").alias("line_no"), F.min("line").alias("line")).unionByName(data)
    for _ in range(2):  # the second run replaces every file
        jobs.write_landing_files(lines, str(tmp_path))
    root = tmp_path / "files"
    assert {len(os.listdir(root / b)) for b in os.listdir(root) if b.startswith("batch_id=")} == {1}
    got = {tuple(r) for r in read_batch_lines(spark, str(root)).collect()}
    assert got == {tuple(r) for r in lines.collect()} and len(got) == 60300


def test_spark_reads_the_batches_as_a_partitioned_table(spark, tmp_path):
    odd = [("A=B/C:%", 1), ("Ä b", 2), (None, 3), ("A=B/C:%", 4)]
    path = str(tmp_path / "odd")
    write_batches(spark.createDataFrame(odd, "batch_id string, n int"), ["batch_id"], ["n"], path)
    write_batches(spark.createDataFrame([("Ä b", 5)], "batch_id string, n int"), ["batch_id"], ["n"], path)
    want = {("A=B/C:%", 1), ("A=B/C:%", 4), ("Ä b", 5), (None, 3)}
    assert {tuple(r) for r in spark.read.schema("n int, batch_id string").parquet(path).select("batch_id", "n").collect()} == want
    assert {tuple(r) for r in read_batches(spark, path, "n int").collect()} == want
