"""The clustered layout: keyed tables bucketed and sorted, time range-sorted,
and every table reads back exactly the built rows."""

import os

from tunedeck import jobs, schemas, steps
from tunedeck.plans import pipeline
from tunedeck.plans.warehouse import Warehouse
from tunedeck.sources.files import bucket_count
from tunedeck.sources.inputs import Inputs


def test_clustered_star_reads_back_built_rows(spark, small):
    wh = Warehouse.fresh(spark, "layout-test", buckets=4, clustered=True)
    wh.reset()
    pipeline.stage_typed_inputs(wh, Inputs(spark, small))
    pipeline.populate_star(wh)
    built = {
        "songplay": jobs.build_songplay(spark, small),
        "users": jobs.build_users(spark, small),
        "song": jobs.build_song(spark, small),
        "artist": jobs.build_artist(spark, small),
        "time": jobs.build_time(spark, small),
    }
    for spec in schemas.STAR_TABLES:
        stored = wh.table(spec)
        want = built[spec.name].select(*stored.columns)
        assert stored.exceptAll(want).count() == 0 and want.exceptAll(stored).count() == 0, spec.name
    for spec in (schemas.SONGPLAY, schemas.USERS, schemas.SONG, schemas.ARTIST):
        info = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {wh.name(spec)}").collect()}
        assert info.get("Num Buckets") == "4", spec.name
        assert spec.key in info.get("Bucket Columns", ""), spec.name
        assert wh.table(spec).select("_metadata.file_path").distinct().count() <= 4, spec.name
    info = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {wh.name(schemas.SONGPLAY)}").collect()}
    assert "session_id" in info.get("Sort Columns", "")


def test_bucketed_tables_join_without_shuffle_of_either_side(spark, small):
    wh = Warehouse.fresh(spark, "bucket-join", buckets=4, clustered=True)
    wh.reset()
    pipeline.stage_typed_inputs(wh, Inputs(spark, small))
    pipeline.populate_star(wh)
    a = wh.table(schemas.USERS)
    b = wh.table(schemas.USERS).withColumnRenamed("level", "level2").select("user_id", "level2")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = a.join(b, "user_id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_refresh_twice_leaves_identical_tables(spark, small):
    wh = Warehouse.fresh(spark, "refresh-twice")
    inputs = Inputs(spark, small)
    pipeline.Refresh(wh, inputs).run()
    first = {s.name: wh.table(s).collect() for s in schemas.ALL_TABLES}
    pipeline.Refresh(wh, inputs).run()
    for s in schemas.ALL_TABLES:
        again = wh.table(s).collect()
        assert sorted(map(str, first[s.name])) == sorted(map(str, again)), s.name


def test_fact_and_time_join_where_they_lie(spark, small):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = steps.replicate_dimension(spark, small, buckets=4)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        rows = joined.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert len(rows) == jobs.build_songplay(spark, small).count()
    assert all(r.hour == r.start_time.hour and r.year == r.start_time.year for r in rows)


def test_buckets_follow_the_input(spark, small, medium):
    sizes = [bucket_count(spark, folder, bucket_bytes=20_000) for folder in (small, medium)]
    assert 1 < sizes[0] * 3 < sizes[1] and bucket_count(spark, small) == 1
    for folder, n in zip((small, medium), sizes):
        assert abs(n - os.path.getsize(f"{folder}/play_log.parquet") / 20_000) <= 1


def test_clustered_star_counts(spark, small):
    counts = {r.table_name: r.n_rows for r in jobs.write_clustered_star(spark, small).collect()}
    built = {r.table_name: r.n_rows for r in jobs.table_row_counts(spark, small).collect()}
    assert counts == {t.name: built[t.name] for t in schemas.STAR_TABLES}
