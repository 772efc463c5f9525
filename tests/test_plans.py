"""Physical plans: filters reach the scan, no Python UDF in batch jobs, top-k
without a global sort."""

from tunedeck import jobs
from tunedeck.operators import star
from tunedeck.sources.inputs import Inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_play_filter_reaches_scan(spark, small):
    inputs = Inputs(spark, small)
    fact = star.build_songplay(star.stage_parsed_events(inputs.play_log), star.stage_song_catalog(inputs.song_catalog))
    plan = _plan(fact)
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan


def test_no_python_udf_in_batch_jobs(spark, small):
    for name in ("star_join", "sessionize_by_gap", "next_song_transitions", "top_songs_per_day", "repeat_listens"):
        plan = _plan(getattr(jobs, name)(spark, small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_top_k_has_no_global_sort(spark, small):
    df = jobs.most_active_users(spark, small)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan or "TopK" in plan


def test_star_join_shuffles_the_fact_for_the_match_and_the_users_only(spark, small):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.star_join(spark, small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    # Exchanges above the scan of the log that carry the user agent, which only fact rows have.
    assert sum("Exchange hashpartitioning" in line for line in _over_fact(plan)) == 2


def test_plays_are_not_sorted_to_match_a_large_catalogue(spark, small):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    inputs = Inputs(spark, small)
    events, songs = star.stage_parsed_events(inputs.play_log), star.stage_song_catalog(inputs.song_catalog)
    expected = star.build_songplay(events, songs).count()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = star.build_songplay(events, songs)
        plan = _plan(fact)
        assert "ShuffledHashJoin" in plan and "Sort " not in plan
        assert fact.count() == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_star_join_does_not_sort_the_fact(spark, small):
    old, expected = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), sorted(map(str, jobs.star_join(spark, small).collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = jobs.star_join(spark, small)
        assert not any("Sort" in line for line in _over_fact(_plan(joined)))
        assert sorted(map(str, joined.collect())) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_song_pairs_are_shuffled_as_numbers(spark, small):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.co_listened_song_pairs(spark, small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    grouped = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "sessions" not in line]
    assert grouped and not any("artist_a" in line and "artist_b" in line for line in grouped)


def _over_fact(plan: str) -> list[str]:
    """Lines of the plan on the path from its root to the scan that reads user agents."""
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if "FileScan" in line and "useragent" in line)
    indent = lambda line: len(line) - len(line.lstrip(" :+-"))
    path, depth = [], indent(lines[at])
    for line in reversed(lines[:at]):
        if indent(line) < depth:
            path.append(line)
            depth = indent(line)
    return path


def test_values_are_counted_in_shares_of_bounded_size(spark):
    from tunedeck.plans.analytics import value_counts

    rows = spark.range(1000).selectExpr("id", "if(id % 4 = 0, null, 'often') as word")
    counts = value_counts(rows, 7)
    assert counts.rdd.getNumPartitions() == 7
    got = {(r.column_name, r.value): r.n for r in counts.collect()}
    assert got == {("word", None): 250, ("word", "often"): 750} | {("id", str(i)): 1 for i in range(1000)}
