"""Physical-plan checks: column pruning, one decode pass, broadcast lookups and
bounded windows, on the plans Spark picks for the jobs."""

import re

from ledgerlake import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_index_scan_reads_only_paths(spark, small):
    schemas = re.findall(r"ReadSchema: (\S+)", plan(jobs.archive_index(spark, small)))
    assert schemas and all(s == "struct<path:string>" for s in schemas)


def test_header_decode_runs_once(spark, small):
    assert plan(jobs.decode_ledgers(spark, small)).count("MapInArrow") == 1


def test_era_routing_broadcasts_the_era_segments(spark, small):
    p = plan(jobs.era_route(spark, small))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_range_windows_are_partitioned_by_range(spark, small):
    for job in (jobs.validate_partitions, jobs.sequence_breaks):
        specs = re.findall(r"windowspecdefinition\(([^)]*)\)", plan(job(spark, small)))
        assert specs
        for spec in specs:
            keys = [k.split("#")[0].strip() for k in spec.split(",")]
            # Every ledger-row window is keyed by the range, never by network alone.
            assert "ledger_start" in keys, spec
