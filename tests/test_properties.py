"""Properties and brute-force checks for jobs whose result SQL cannot state."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunedeck import jobs, steps
from tunedeck.plans import dimensions, pipeline, sessions
from tunedeck.plans.warehouse import Warehouse
from tunedeck.sources.inputs import Inputs


@pytest.fixture(scope="module")
def log(spark, small):
    return spark.read.parquet(os.path.join(small, "play_log.parquet"))


def test_pagerank_matches_power_iteration(spark, small, log):
    got = {(r["artist"], r["song"]): r["rank"] for r in jobs.song_graph_rank(spark, small).collect()}
    edges = sessions.next_song_transitions(log, min_count=1).collect()
    nodes = sorted({(e["from_artist"], e["from_song"]) for e in edges} | {(e["to_artist"], e["to_song"]) for e in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for e in edges:
        w[idx[(e["from_artist"], e["from_song"])], idx[(e["to_artist"], e["to_song"])]] += e["transitions"]
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        dangling = r[out == 0].sum()
        contrib = (r[out > 0] / out[out > 0]) @ w[out > 0]
        r = 0.15 / n + 0.85 * (contrib + dangling / n)
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node, i in idx.items():
        assert got[node] == pytest.approx(r[i], abs=1e-9)


def test_pagerank_settles_in_few_iterations_where_nodes_have_no_links(spark, monkeypatch):
    from tunedeck.plans.graph import pagerank

    edges = spark.createDataFrame([(i, (i * i + 7 * j) % 97, 1.0) for i in range(80) for j in range(1, 5)], "src long, dst long, w double")
    kind, stored = type(edges), []
    checkpoint = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda df: stored.append(1) or checkpoint(df))
    assert pagerank(edges, check_every=10).agg(F.sum("rank")).first()[0] == pytest.approx(1.0)
    assert len(stored) <= 7  # nodes, links, and the ranks of every tenth iteration


@pytest.mark.parametrize("hubs, min_shared", [(64, 3), (1, 3), (2, 5)])
def test_components_match_union_find(spark, small, log, hubs, min_shared):
    from tunedeck.plans import graph

    result = graph.artist_listener_components(log, min_shared=min_shared, hubs=hubs)
    got = {r["artist"]: (r["component"], r["component_size"]) for r in result.collect()}
    plays = log.where("page = 'NextSong' AND artist IS NOT NULL")
    artists = {r["artist"] for r in plays.select("artist").distinct().collect()}
    listeners = {}
    for r in plays.where("userid IS NOT NULL AND userid <> ''").select("userid", "artist").distinct().collect():
        listeners.setdefault(r["artist"], set()).add(r["userid"])
    parent = {a: a for a in artists}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    names = sorted(listeners)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            if len(listeners[a] & listeners[b]) >= min_shared:
                parent[find(a)] = find(b)
    groups = {}
    for a in artists:
        groups.setdefault(find(a), []).append(a)
    want = {a: (min(g), len(g)) for g in groups.values() for a in g}
    assert got == want


def test_approx_listeners_within_bound(spark, small):
    exact = {r["artist"]: r["listeners"] for r in jobs.artist_reach(spark, small).collect()}
    approx = {r["artist"]: r["listeners_approx"] for r in jobs.approx_artist_listeners(spark, small).collect()}
    assert set(exact) == set(approx)
    for a, e in exact.items():
        assert abs(approx[a] - e) <= 0.05 * e + 1


def test_session_quantiles_within_rank_error(spark, small):
    durations = sorted(r["duration_s"] for r in jobs.session_summary(spark, small).collect())
    n = len(durations)
    for r in jobs.approx_session_length_quantiles(spark, small).collect():
        below = sum(1 for d in durations if d < r["duration_s"])
        at_or_below = sum(1 for d in durations if d <= r["duration_s"])
        assert below <= (r["p"] + 0.01) * n and at_or_below >= (r["p"] - 0.01) * n


def test_heavy_hitters(spark, small, log):
    p = log.where("page = 'NextSong'")
    n = p.count()
    exact = {(r["artist"], r["song"]): r["count"] for r in p.where("artist IS NOT NULL AND song IS NOT NULL")
             .groupBy("artist", "song").count().collect()}
    got = {(r["artist"], r["song"]): r["plays_approx"] for r in jobs.approx_heavy_hitter_songs(spark, small).collect()}
    for s, c in exact.items():
        if c >= 0.01 * n:
            assert s in got
        if c < 0.009 * n:
            assert s not in got
    for s, c in got.items():
        assert abs(c - exact[s]) <= 0.001 * n


def test_sample_is_a_sub_bag_within_bounds(spark, medium):
    first = jobs.sample_plays_by_level(spark, medium)
    again = jobs.sample_plays_by_level(spark, medium)
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    log = spark.read.parquet(os.path.join(medium, "play_log.parquet")).where("page = 'NextSong'")
    assert first.exceptAll(log).count() == 0
    totals = {r["level"]: r["count"] for r in log.groupBy("level").count().collect()}
    kept = {r["level"]: r["count"] for r in first.groupBy("level").count().collect()}
    for level, n in totals.items():
        k = kept.get(level, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1


def test_dimension_upserts_equal_one_pass(spark, small, log):
    current = jobs.users_current_level(spark, small)
    one_pass = sessions.latest_user_rows(log)
    assert current.exceptAll(one_pass.select(*current.columns)).count() == 0
    assert one_pass.count() == current.count()
    history = jobs.users_level_history(spark, small)
    batch = sessions.level_spells(log)
    assert history.exceptAll(batch.select(*history.columns)).count() == 0
    assert batch.exceptAll(history).count() == 0
    assert history.where("is_current").groupBy("user_id").count().where("count <> 1").count() == 0


def test_dedupe_is_idempotent(spark, small, log):
    from tunedeck.plans import activity

    once = activity.dedupe_events(log)
    twice = activity.dedupe_events(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_incremental_equals_full_load(spark, small):
    per_day = jobs.incremental_load_by_day(spark, small)
    totals = per_day.agg(F.sum("events_loaded"), F.sum("fact_rows_added"), F.sum("user_rows_added")).collect()[0]
    full = {r["table_name"]: r["n_rows"] for r in jobs.table_row_counts(spark, small).collect()}
    assert (totals[0], totals[1], totals[2]) == (full["stg_events"], full["songplay"], full["users"])


def test_daily_load_that_stops_between_writes_ends_like_a_full_load(spark, small, monkeypatch):
    load = pipeline.DailyLoad(Warehouse.fresh(spark, "daily-stop"), Inputs(spark, small))
    write = load.wh.overwrite

    def stops(spec, rows):
        if spec.name == "users":
            raise RuntimeError("stopped")
        write(spec, rows)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(load.wh, "overwrite", stops)
        load.run(batch_days=60)
    assert load.wh.table("songplay").count() > 0 and not load.loaded_dates()
    days = load.run(batch_days=60).collect()
    assert load.run(batch_days=60).count() == len(days)
    for name in ("stage_parsed_events", "build_songplay", "build_users", "build_time", "build_song", "build_artist"):
        want = getattr(jobs, name)(spark, small)
        got = load.wh.table({"stage_parsed_events": "stg_events"}.get(name, name.removeprefix("build_"))).select(want.columns)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty(), name


def test_merging_the_log_again_stores_nothing_new(spark, log):
    wh = Warehouse.fresh(spark, "merge-again")
    dimensions.merge_level_history(wh, log)
    sizes = [wh.table(t).count() for t in ("level_events", "users_level_history")]
    dimensions.merge_level_history(wh, log)
    assert [wh.table(t).count() for t in ("level_events", "users_level_history")] == sizes


def test_match_report_agrees_with_fact(spark, small):
    report = jobs.catalogue_match_report(spark, small).collect()[0]
    assert report["fact_rows"] == jobs.build_songplay(spark, small).count()


def test_models_produce_scores(spark, medium):
    for scores, name in ((jobs.churn_prediction(spark, medium), "churn_score"), (jobs.upgrade_propensity(spark, medium), "upgrade_score")):
        found = scores.collect()
        assert found and all(0 <= r[name] <= 1 for r in found) and len({r.user_id for r in found}) == len(found)
    recs = jobs.song_recommendations(spark, medium)
    assert recs.groupBy("user_id").count().where("count <> 10").count() == 0
    fact = jobs.build_songplay(spark, medium).where("song_id IS NOT NULL").select("user_id", "song_id")
    assert recs.join(fact, ["user_id", "song_id"], "left_semi").count() == 0
    forecast = jobs.daily_plays_forecast(spark, medium).collect()
    assert len(forecast) == 14 and all(r["plays_forecast"] >= 0 for r in forecast)


def test_broadcast_time_join_keeps_fact_rows(spark, small):
    assert steps.replicate_dimension(spark, small).count() == jobs.build_songplay(spark, small).count()


def test_a_long_chain_is_one_component(spark):
    from tunedeck.plans.graph import connected_components

    names = [f"artist {i * 37 % 150:03d}" for i in range(150)]
    nodes = spark.createDataFrame([(n,) for n in [*names, "alone"]], "node string")
    edges = spark.createDataFrame(list(zip(names, names[1:])), "a string, b string")
    got = {r.node: r.label for r in connected_components(nodes, edges).collect()}
    assert got == {**dict.fromkeys(names, "artist 000"), "alone": "alone"}


def test_the_sample_does_not_depend_on_file_splits(spark, medium):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        whole = sorted(map(str, jobs.sample_plays_by_level(spark, medium).collect()))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
        split = sorted(map(str, jobs.sample_plays_by_level(spark, medium).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert whole and whole == split


def test_json_texts_of_one_and_of_several_objects(spark):
    from tunedeck import schemas
    from tunedeck.sources.json_load import good_rows, is_one_object, parse_documents_by_name

    # Made-up bodies, some deliberately broken.
    one = ['{"a":1}', ' {"a":{"b":[1,2]}} ', '{"a":"}{"}']
    other = ['{"a":1}] junk', '{"a":1} junk', '{"a":1}{"a":2}', '{"a":', "", "[1]", '{"a":1},{"a":2}', '"x"']
    rows = spark.createDataFrame([(t,) for t in one + other], "t string").select("t", is_one_object(F.col("t")).alias("ok")).collect()
    assert [r.t for r in rows if r.ok] == one

    song = '{"song_id":"%s","extra":{"duration":5.5},"duration":7.5}'
    bodies = [song % "S1" + song % "S2", song % "S3" + " \n" + song % "S4", song % "S5" + "x"]
    docs = spark.createDataFrame([(f"f{i}", b) for i, b in enumerate(bodies)], "src_file string, body string")
    got = good_rows(parse_documents_by_name(docs, schemas.STG_SONGS), schemas.STG_SONGS).collect()
    assert sorted((r.song_id, int(r.duration)) for r in got) == [("S1", 7), ("S2", 7), ("S3", 7), ("S4", 7)]


def test_export_names_no_one(spark, data_dir):
    log = spark.read.parquet(f"{data_dir}/odd/play_log.parquet")
    plays = log.where("page = 'NextSong' and userid <> ''").collect()
    got = jobs.pseudonymised_plays(spark, f"{data_dir}/odd", "made-up secret").collect()
    pairs = {}
    for p in plays:
        pairs.setdefault((p.gender, p.location.rpartition(", ")[2] if ", " in (p.location or "") else None), set()).add(p.userid)
    assert len(got) == len(plays) and len({r.user_key for r in got}) == len({p.userid for p in plays})
    assert {(r.gender, r.state) for r in got} - {(None, None)} == {k for k, users in pairs.items() if len(users) >= 5} - {(None, None)}
    assert all(r.hour_start.minute == r.hour_start.second == 0 for r in got)
    assert {r.user_key for r in got}.isdisjoint(r.user_key for r in jobs.pseudonymised_plays(spark, f"{data_dir}/odd").collect())


def test_rank_without_transitions(spark, data_dir):
    from tunedeck.plans.graph import song_graph_rank

    assert song_graph_rank(spark.read.parquet(f"{data_dir}/odd/play_log.parquet").limit(0)).count() == 0
