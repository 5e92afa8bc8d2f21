"""Numbering and ranking operators: exact 1..n, stable across partitionings, hot groups split."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tarmac.operators import numbering
from tarmac.operators.numbering import dense_rank_within, number_rows, number_with_previous


def test_numbers_are_one_to_n_in_order(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("v"))
    out = number_rows(df.repartition(13), [F.col("v").asc()], name="n").collect()
    assert sorted(r.n for r in out) == list(range(1, 5001))
    assert all(r.n == r.v + 1 for r in out)


def test_more_rows_are_sorted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(numbering, "SORTED_ROWS", 100)
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("v"))
    out = number_rows(df, [F.col("v").asc()], name="n", size=5000)
    assert len(out.inputFiles()) > 40 and all(r.n == r.v + 1 for r in out.collect())


def test_same_numbers_for_any_input_partitioning(spark):
    df = spark.range(0, 3000).select((F.col("id") % 37).alias("g"), (F.col("id") * 31 % 1000).alias("v"), "id")
    a = number_rows(df.repartition(3), [F.col("v").asc(), F.col("id").asc()], ["g"], "n")
    b = number_rows(df.repartition(17), [F.col("v").asc(), F.col("id").asc()], ["g"], "n")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_hot_group_matches_window_numbering(spark):
    # One group holds a third of the rows; a NULL group is present too.
    df = spark.range(0, 6000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise((F.col("id") % 50).cast("string")).alias("g"),
        ((F.col("id") * 7) % 997).alias("v"),
        "id",
    )
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = number_rows(df, [F.col("v").desc(), F.col("id").asc()], ["g"], "n")
        w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("id").asc())
        want = df.withColumn("n", F.row_number().over(w))
        assert sorted(map(tuple, got.select("g", "v", "id", "n").collect()), key=str) == sorted(
            map(tuple, want.select("g", "v", "id", "n").collect()), key=str
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_identical_rows_get_distinct_numbers(spark):
    df = spark.range(0, 2000).select(F.lit("same").alias("x"))
    out = number_rows(df, [F.col("x").asc()], name="n")
    assert sorted(r.n for r in out.collect()) == list(range(1, 2001))


def test_dense_rank_matches_window(spark):
    df = spark.range(0, 3000).select(
        (F.col("id") % 4).cast("string").alias("g"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.col("id") % 40).alias("v"),
        "id",
    )
    got = dense_rank_within(df, "v", True, ["g"], "r").select("id", "r")
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    want = df.select("id", F.dense_rank().over(w).alias("r"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_previous_row_is_of_the_same_group(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), (None, 1), (None, 5), ("a", 9)], "g string, v int")
    out = number_with_previous(df.repartition(3), [F.col("v").asc()], ["g"], ["v"], "n")
    assert sorted(map(tuple, out.select("g", "v", "n", "prev_v").collect()), key=str) == sorted(
        [("a", 1, 1, None), ("a", 2, 2, 1), ("a", 9, 3, 2), ("b", 1, 1, None), (None, 1, 1, None), (None, 5, 2, 1)], key=str
    )


def test_empty_table(spark):
    df = spark.createDataFrame([], "g string, v int")
    assert number_rows(df, [F.col("v").asc()], ["g"], "n").collect() == []


def test_groups_longer_than_a_block_keep_their_numbers_and_previous_rows(spark, monkeypatch):
    monkeypatch.setattr(numbering, "SORTED_ROWS", 4)
    rows = [(g, v) for g, n in (("a", 3), (None, 11), ("b", 1), ("c", 9)) for v in range(n)]
    out = number_with_previous(spark.createDataFrame(rows, "g string, v int").repartition(3), [F.col("v").asc()], ["g"], ["v"], "n")
    assert sorted(map(tuple, out.select("v", "n", "prev_v", F.coalesce("g", F.lit("-"))).collect()), key=str) == sorted(
        ((v, v + 1, v - 1 if v else None, g or "-") for g, v in rows), key=str
    )


def test_rows_move_once_to_find_the_previous_one(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("g"), F.col("id").alias("v"))
    plan = number_with_previous(df, [F.col("v").asc()], ["g"], ["v"], "n")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "Window" in plan
