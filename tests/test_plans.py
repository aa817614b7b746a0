"""Physical plans: native expressions only in detection, no Cartesian products, pruned scans."""

import tempfile

from pyspark.sql import functions as F

from speedwatch.plans import detection, store


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_detection_runs_without_python_or_cartesian_products(spark, sf001):
    for job in (detection.detect_violations, detection.detect_violations_by_rule, detection.segment_travel_speed):
        plan = _plan(job(spark, sf001))
        for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert forbidden not in plan, (job.__name__, forbidden)
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan or "BroadcastHashJoin" in plan


def test_day_scan_prunes_date_partitions(spark, sf001):
    folder = tempfile.mkdtemp(prefix="docs-") + "/documents"
    store.daily_documents(spark, sf001).write.partitionBy("date").parquet(folder)
    day = spark.read.parquet(folder).where(F.col("date") == F.lit("2026-03-15").cast("date"))
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and "2026-03-15" in plan


def test_readings_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(detection.camera_segments(spark, sf001))
    assert "ReadSchema: struct<camera_id:int,position:double,speed_limit:int>" in plan


def test_stored_lookups_prune_and_push_down(spark, sf001):
    import datetime as dt

    from speedwatch import jobs
    from speedwatch.plans import stored

    store = tempfile.mkdtemp(prefix="store-")
    jobs.load_cameras(spark, sf001, store)
    jobs.detect(spark, sf001, store)
    found = stored.find_stored_violations(
        spark, store, date_from=dt.date(2026, 3, 9), date_to=dt.date(2026, 3, 15), camera_id_start=1
    )
    plan = _plan(found)
    assert "PartitionFilters: [isnotnull(date" in plan and "2026-03-09" in plan
    assert "PushedFilters: [IsNotNull(camera_id_start), EqualTo(camera_id_start,1)]" in plan
    assert found.count() > 0
    assert found.where((F.col("camera_id_start") != 1) | (F.col("date") > F.lit(dt.date(2026, 3, 15)))).count() == 0
    day = stored.documents_of_day(spark, store, dt.date(2026, 3, 15))
    assert "PushedFilters: [IsNotNull(date), EqualTo(date,2026-03-15)]" in _plan(day)
    report = stored.stored_map_report(spark, store, dt.date(2026, 3, 15))
    assert report.where("layer = 'marker'").count() == day.agg(F.sum("violation_count")).first()[0]


def test_broadcast_only_below_the_size_bound(spark):
    from speedwatch.operators.dimension import bounded_broadcast

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        hinted = big.join(bounded_broadcast(small, max_rows=100), "k")
        plain = big.join(bounded_broadcast(big.select("k"), max_rows=100), "k")
        assert "BroadcastHashJoin" in hinted._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plain._jdf.queryExecution().executedPlan().toString()
        assert hinted.count() == 10 and plain.count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
