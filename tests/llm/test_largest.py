from ledgerlake.llm.largest import largest


def test_takes_whole_groups_of_like_values(spark):
    values = [0, 1, 1, 1, 5, 5, 90, 100, 100000]
    df = spark.createDataFrame([(v,) for v in values], "n long")
    take = lambda most: sorted(r.n for r in largest(df, "n", most).collect())
    assert take(0) == [] and take(1) == [100000] and take(4) == [90, 100, 100000]
    assert take(7) == [5, 5, 90, 100, 100000] and take(8) == [v for v in values if v]
    assert largest(df.where("n = 1"), "n", 2).count() == 0 and largest(df.limit(0), "n", 5).count() == 0
