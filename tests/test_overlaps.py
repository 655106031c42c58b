import random
from collections import Counter

from ledgerlake.operators import catalog


def test_overlaps_are_those_of_counting_each_ledger(spark):
    rng = random.Random(4)
    ranges = [(rng.choice("ab"), start, start + rng.randrange(-2, 40)) for start in (rng.randrange(300) for _ in range(60))]
    ranges += [("c", 1, 10), ("c", 11, 20), ("c", 5, 10), ("c", 11, 15), ("d", 1, 9), ("d", 1, 9), (None, 1, 3), (None, 2, 3)]
    held = Counter((d, x) for d, a, b in set(ranges) for x in range(a, b + 1))
    want, run = set(), None
    for (dataset, x), n in sorted(held.items(), key=lambda i: (str(i[0][0]), i[0][1])):
        if run and run[0] == dataset and run[2] == x - 1 and run[3] == n:
            run[2] = x
        else:
            want.add(tuple(run or ()))
            run = [dataset, x, x, n]
    want.add(tuple(run))
    df = spark.createDataFrame(ranges, "dataset_id string, ledger_start long, ledger_end long")
    got = [tuple(r) for r in catalog.overlapping_commits(df).collect()]
    assert len(got) == len(set(got)) and {g for g in got if g[0]} == {w for w in want if w and w[0] and w[3] > 1}
    assert ("c", 5, 15, 2) in got and not any(g[0] == "d" for g in got)
    assert catalog.overlapping_commits(df.limit(0)).count() == 0
