"""Loads from raw JSON through the star, on a small hand-made input.

The records below are made up for the test. They cover truncated lengths,
catalogue duplicates, case-sensitive matching, null join keys, quoted and empty
user ids, a daylight-saving-gap time and ISO week edges.
"""

import json

import pytest

from tunedeck import jobs, schemas
from tunedeck.plans.warehouse import Warehouse
from tunedeck.sources import json_load

SONG_DOCS = [
    '{"num_songs":1,"song_id":"SO1","title":"Blue Hour","duration":152.92036,"year":0,"artist_id":"AR1",'
    '"artist_name":"Ada Quartet","artist_location":"","artist_latitude":null,"artist_longitude":null}',
    '{"num_songs":1,"song_id":"SO2","title":"Cold Front","duration":200.1,"year":1999,"artist_id":"AR2",'
    '"artist_name":"Bo Lund","artist_location":"Memphis","artist_latitude":35.7,"artist_longitude":-90.9}',
    '{"num_songs":1,"song_id":"SO2","title":"Cold Front","duration":200.1,"year":1999,"artist_id":"AR2",'
    '"artist_name":"Bo Lund","artist_location":"Memphis","artist_latitude":35.7,"artist_longitude":-90.9}',
    '{"num_songs":1,"song_id":"SO3","title":"Dune","duration":99.5,"year":2004,"artist_id":"AR2",'
    '"artist_name":"Bo Lund feat. Cy","artist_location":"Memphis","artist_latitude":35.7,"artist_longitude":-90.9}',
    '{"num_songs":1,"song_id":"SO4","title":"Blue Hour","duration":152.5,"year":2010,"artist_id":"AR3",'
    '"artist_name":"\\u00c9mile","artist_latitude":-0.7,"artist_longitude":2.35,"extra":"ignored"}',
]

LOG_LINES = [
    '{"page":"NextSong","userId":"1","firstName":"Kai","level":"free","sessionId":7,"ts":1541980799999,'
    '"song":"Blue Hour","artist":"Ada Quartet","length":152.92036,"registration":1540919166796.0}',
    '{"page":"NextSong","userId":"1","firstName":"Kai","level":"free","sessionId":7,"ts":1541980800001,'
    '"song":"Blue Hour","artist":"Ada Quartet","length":152.1}',
    '{"page":"NextSong","userId":"1","firstName":"Kai","level":"paid","sessionId":7,"ts":1541980800999,'
    '"song":"Blue Hour","artist":"Ada Quartet","length":153.0}',
    '{"page":"NextSong","userId":2,"firstName":"Noor","level":"free","sessionId":8,"ts":1546214400000,'
    '"song":"Cold Front","artist":"Bo Lund","length":200.1}',
    '{"page":"NextSong","userId":2,"firstName":"Noor","level":"free","sessionId":8,"ts":1609459200000,'
    '"song":"blue hour","artist":"Ada Quartet","length":152.92036}',
    '{"page":"NextSong","userId":2,"firstName":"Noor","level":"free","sessionId":9,"ts":1520735400000}',
    '{"page":"Home","userId":"","level":"free","sessionId":10,"ts":1541980800000}',
    '{"page":"nextsong","userId":3,"firstName":"Sam","level":"paid","sessionId":11,"ts":1541980800000}',
]

BAD_LINES = ["{bad", "", '{"page":"NextSong","userId":"abc","sessionId":1,"ts":1}', '{"a":1}{"a":2}']


def _write_inputs(spark, folder, lines, docs):
    paths = [(i + 1, f"$['{k}']") for i, k in enumerate(schemas.EVENT_JSON_KEYS)]
    spark.createDataFrame(paths, "col_pos bigint, json_path string").write.parquet(f"{folder}/log_jsonpaths.parquet")
    spark.createDataFrame(
        [("log_data/2018/11/2018-11-11-events.json", i + 1, line) for i, line in enumerate(lines)],
        "src_file string, line_no int, line string",
    ).write.parquet(f"{folder}/log_lines.parquet")
    spark.createDataFrame(
        [(f"song_data/A/A/A/TR{i}.json", body) for i, body in enumerate(docs)], "src_file string, body string"
    ).write.parquet(f"{folder}/song_docs.parquet")
    spark.createDataFrame([], schemas.PLAY_LOG).write.parquet(f"{folder}/play_log.parquet")
    catalog = "num_songs int, artist_id string, artist_latitude double, artist_longitude double, " \
        "artist_location string, artist_name string, song_id string, title string, duration double, " \
        "year int, src_file string"
    spark.createDataFrame([], catalog).write.parquet(f"{folder}/song_catalog.parquet")


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    _write_inputs(spark, folder, LOG_LINES, SONG_DOCS)
    return folder


@pytest.fixture(scope="module")
def golden_with_bad(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden_bad"))
    _write_inputs(spark, folder, LOG_LINES + BAD_LINES, SONG_DOCS + ["", '{"num_songs":1', '{"a":1}\n{"b":2}'])
    return folder


def _counts(df):
    return {r["table_name"]: r["n_rows"] for r in df.collect()}


def test_one_run_counts(spark, golden):
    assert _counts(jobs.run_elt(spark, golden)) == {
        "stg_events": 8, "stg_songs": 5, "songplay": 7, "users": 3, "song": 4, "artist": 4, "time": 7,
    }


def test_second_run_compounds(spark, golden):
    assert _counts(jobs.rerun_without_reset(spark, golden)) == {
        "stg_events": 16, "stg_songs": 10, "songplay": 29, "users": 6, "song": 8, "artist": 8, "time": 36,
    }


@pytest.fixture
def parses(monkeypatch):
    """Names of the raw inputs that were parsed, in order."""
    from tunedeck.plans import pipeline

    done = []
    for name in ("parse_log_lines", "parse_song_docs"):
        parse = getattr(pipeline, name)
        monkeypatch.setattr(pipeline, name, lambda inputs, name=name, parse=parse: done.append(name) or parse(inputs))
    return done


def test_second_run_does_not_parse_again(spark, golden_with_bad, parses):
    jobs.rerun_without_reset(spark, golden_with_bad)
    assert sorted(parses) == ["parse_log_lines", "parse_song_docs"]


def test_repeated_refresh_parses_once_and_counts_every_load(spark, golden_with_bad, parses):
    wh = Warehouse.fresh(spark, "refresh-totals")
    jobs.refresh_star(spark, golden_with_bad, runs=2, warehouse=wh)
    assert sorted(parses) == ["parse_log_lines", "parse_song_docs"]
    assert sorted(map(tuple, wh.table(schemas.LOAD_TOTALS).collect())) == [("stg_events", 8, 4)] * 2 + [("stg_songs", 7, 2)] * 2
    assert (wh.table(schemas.BAD_LOG_LINES).count(), wh.table(schemas.BAD_SONG_FILES).count()) == (4, 2)


def test_loads_of_shared_records_fill_the_same_tables(spark, tmp_path_factory):
    """Lines and files here are made up: bad ones, ones without ids and ones that come twice."""
    from tunedeck.plans import pipeline
    from tunedeck.sources.inputs import Inputs

    folder = str(tmp_path_factory.mktemp("shared-records"))
    nameless = ['{"page":"NextSong","level":"free","sessionId":7,"ts":1}', '{"page":"NextSong","userId":1}', "{}"]
    _write_inputs(spark, folder, [*LOG_LINES, *LOG_LINES[:2], *BAD_LINES, *nameless], [*SONG_DOCS, SONG_DOCS[0], "", '{"title":"t"}', "{"])
    inputs, tables = Inputs(spark, folder), (*schemas.ALL_TABLES, *schemas.QUARANTINE_TABLES, schemas.LOAD_TOTALS)

    def rows(records):
        wh = Warehouse.fresh(spark, "shared-records")
        for _ in range(2):
            pipeline.run_elt(wh, inputs, records=records)
        return {s.name: sorted(map(str, wh.table(s).collect())) for s in tables}

    shared = rows(pipeline.RawRecords(inputs))
    assert shared == rows(None) and all(shared.values())


def test_refresh_and_restart_equal_one_run(spark, golden):
    one = _counts(jobs.run_elt(spark, golden))
    assert _counts(jobs.refresh_star(spark, golden)) == one
    assert _counts(jobs.restart_after_stop(spark, golden)) == one


def test_bad_records_are_set_aside(spark, golden_with_bad):
    assert jobs.load_event_staging(spark, golden_with_bad).count() == 8
    assert jobs.load_song_staging(spark, golden_with_bad).count() == 5 + 2


def _staged_lines(spark, lines):
    frame = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "src_file string, line_no int, line string")
    paths = [f"$['{k}']" for k in schemas.EVENT_JSON_KEYS]
    return json_load.parse_lines_by_paths(frame, schemas.STG_EVENTS, paths).orderBy("line_no").collect()


def test_only_strict_json_objects_load(spark):
    good = ['{"page":"a"}', ' {"page":"a"}\t', '{"x":{"page":1},"page":"a"}']
    bad = ["{'page':'a'}", '{"page":"a"} x', '{"page":"a"},{"page":"a"}', '["a"]', '{page:"a"}', '{"page":"a"', "7", '{"length":NaN}']
    rows = _staged_lines(spark, [*good, *bad, "", " \t", None])
    assert [r._reason for r in rows] == [None] * 3 + ["not exactly one JSON object"] * len(bad) + ["empty"] * 3
    assert [r.page for r in rows[:3]] == ["a"] * 3


def test_numbers_keep_their_text(spark):
    texts = ["1508672143156.0", "5", "1.50", "-0.0", "1E3", "12345678901234567890"]
    nested = '{"x":{"registration":5},"registration":%s,"y":[{"registration":6}]}'
    assert [r.registration for r in _staged_lines(spark, [nested % t for t in texts])] == texts
    assert [r.registration for r in _staged_lines(spark, ['{"registration":"%s"}' % t for t in texts])] == texts


def test_numbers_out_of_range_or_cut_short_are_bad(spark):
    """The values are made up for the test."""
    good = {"152.92036": 152, "-0.9": 0, "999999999999999999.9": 10**18 - 1, "": None, "1e2": 100}
    bad = ["1000000000000000000", "-1e18", "1e30", "x", " ", "NaN"]
    rows = _staged_lines(spark, ['{"length":"%s"}' % v for v in [*good, *bad]])
    assert [(r.length, r._reason) for r in rows[: len(good)]] == [(v, None) for v in good.values()]
    assert [r._reason for r in rows[len(good) :]] == ["bad value for length"] * len(bad)
    whole = {"7": 7, "-7": -7, "": None}
    rows = _staged_lines(spark, ['{"status":"%s"}' % v for v in [*whole, "7.0", "2147483648", " 7", "x"]])
    assert [(r.status, r._reason) for r in rows[:3]] == [(v, None) for v in whole.values()]
    assert [r._reason for r in rows[3:]] == ["bad value for status"] * 4


def test_each_decimal_is_converted_once_to_judge_and_once_to_keep_it(spark):
    lines = spark.createDataFrame([("f", 1, LOG_LINES[0])], "src_file string, line_no int, line string")
    parsed = json_load.parse_lines_by_paths(lines, schemas.STG_EVENTS, [f"$['{k}']" for k in schemas.EVENT_JSON_KEYS])
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    try:
        plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert plan.count("length as decimal(38,18))") == 2


def test_documents_of_several_objects(spark):
    bodies = {
        '{"title":"a} {b"}{"title":"c"}': ["a} {b", "c"], '{"title":"a"}\n\n{"title":"b"}\n': ["a", "b"], '{"title":"}{"}': ["}{"],
        '{"title":"a"}{"title":"b"': None, '{"title":"a"} x {"title":"b"}': None, '{"title":"a"}{"year":"b"}': None, "": None, "\n": None,
    }
    frame = spark.createDataFrame([(b, b) for b in bodies], "src_file string, body string")
    rows = json_load.parse_documents_by_name(frame, schemas.STG_SONGS).collect()
    for body, titles in bodies.items():
        got = [r for r in rows if r.src_file == body]
        assert [r.title for r in got] == (titles or [None]), body
        assert all((r._reason is None) == (titles is not None) for r in got), body


def test_loads_count_good_and_bad(spark, golden_with_bad):
    wh = Warehouse.fresh(spark, "totals")
    jobs.load_event_staging(spark, golden_with_bad, wh)
    jobs.load_song_staging(spark, golden_with_bad, wh)
    assert sorted(map(tuple, wh.table(schemas.LOAD_TOTALS).collect())) == [("stg_events", 8, 4), ("stg_songs", 7, 2)]


def test_staged_values(spark, golden):
    ev = {r["ts"]: r for r in jobs.load_event_staging(spark, golden).collect()}
    e1 = ev[1541980799999]
    assert e1["length"] == 152 and e1["userid"] == 1 and e1["registration"] == "1540919166796.0"
    assert ev[1541980800000]["userid"] is None or ev[1541980800000]["page"] == "nextsong"
    songs = {r["song_id"]: r for r in jobs.load_song_staging(spark, golden).collect()}
    assert songs["SO2"]["artist_latitude"] == 35 and songs["SO2"]["artist_longitude"] == -90
    assert songs["SO4"]["artist_name"] == "Émile"


def test_fact_ids_and_calendar(spark, golden):
    from tunedeck.operators import star
    from tunedeck.plans.warehouse import Warehouse
    from tunedeck.plans import pipeline
    from tunedeck.sources.inputs import Inputs

    wh = Warehouse.fresh(spark, "golden-fact")
    wh.reset()
    pipeline.run_elt(wh, Inputs(spark, golden))
    fact = wh.table(schemas.SONGPLAY).collect()
    by_id = {}
    for r in fact:
        by_id.setdefault(r["songplay_id"], []).append(r)
    assert len(by_id["95861508e8fd944a308896f844b56dbd"]) == 2
    time_rows = star.build_time(wh.table(schemas.SONGPLAY)).collect()
    weeks = {(str(r["start_time"]), r["week"], r["year"], r["weekday"]) for r in time_rows}
    assert ("2018-11-11 23:59:59", 45, 2018, "0") in weeks
    assert ("2018-12-31 00:00:00", 1, 2018, "1") in weeks
    assert ("2021-01-01 00:00:00", 53, 2021, "5") in weeks
    assert ("2018-03-11 02:30:00", 10, 2018, "0") in weeks


@pytest.mark.parametrize("key, column", [("ts", "songplay.songplay_id"), ("sessionId", "songplay.songplay_id")])
def test_play_without_a_key_fails_its_write_but_not_a_load(spark, tmp_path_factory, key, column):
    from tunedeck.operators import star

    folder = str(tmp_path_factory.mktemp("without-key"))
    record = {"page": "NextSong", "userId": "1", "sessionId": 7, "ts": 1541980799999, "song": "x", "artist": "y", "length": 1}
    del record[key]
    _write_inputs(spark, folder, [json.dumps(record), LOG_LINES[0]], SONG_DOCS)
    wh = Warehouse.fresh(spark, "without-key")
    counts = _counts(jobs.run_elt(spark, folder, wh))
    assert (counts["stg_events"], counts["songplay"], counts["time"], counts["users"]) == (2, 1, 1, 2)
    assert wh.table(schemas.PLAYS_WITHOUT_KEY).count() == 1
    with pytest.raises(Exception, match=f"required column {column}"):
        wh.append(schemas.SONGPLAY, star.build_songplay(wh.table(schemas.STG_EVENTS), wh.table(schemas.STG_SONGS)))


def test_daylight_saving_gap_time_in_another_zone(spark, golden):
    import hashlib

    from tunedeck.operators import star
    from tunedeck.plans import pipeline
    from tunedeck.plans.warehouse import Warehouse
    from tunedeck.sources.inputs import Inputs

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        wh = Warehouse.fresh(spark, "golden-zone")
        wh.reset()
        pipeline.run_elt(wh, Inputs(spark, golden))
        fact = wh.table(schemas.SONGPLAY).where("session_id = 9").collect()
        assert str(fact[0]["start_time"]) == "2018-03-11 02:30:00"
        assert fact[0]["songplay_id"] == hashlib.md5(b"92018-03-11 02:30:00").hexdigest()
        t = star.build_time(wh.table(schemas.SONGPLAY)).where("day = 11 AND month = '3'").collect()
        assert [(r["hour"], r["week"], r["weekday"]) for r in t] == [(2, 10, "0")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_catalog_operations(spark, golden):
    from tunedeck import steps

    created = _counts(steps.create_table(spark, golden))
    assert set(created) == {s.name for s in schemas.ALL_TABLES}
    assert created["stg_songs"] == 0 and created["stg_events"] == 0
    dropped = _counts(steps.drop_table(spark, golden))
    assert "stg_events" not in dropped and dropped["songplay"] == 0
    reset = _counts(steps.reset_warehouse(spark, golden))
    assert set(reset) == {s.name for s in schemas.ALL_TABLES} and set(reset.values()) == {0}


def test_jobs_load_one_named_warehouse_in_turn(spark, small):
    wh = lambda: Warehouse(spark, database="music_test")
    once = {r.table_name: r.n_rows for r in jobs.table_row_counts(spark, small).collect()}
    first, second = jobs.build_users(spark, small, wh()).count(), jobs.build_users(spark, small, wh()).count()
    assert (first, second) == (once["users"], 2 * once["users"])
    nameless = spark.read.parquet(f"{small}/play_log.parquet").where("page = 'NextSong' and coalesce(userid, '') = ''")
    assert wh().table(schemas.PLAYS_WITHOUT_USER).count() == 2 * nameless.count()
    jobs.build_songplay(spark, small, wh())
    assert jobs.build_time(spark, small, wh()).count() == once["songplay"]
    assert wh().table(schemas.SONGPLAY).count() == once["songplay"]
    jobs.refresh_star(spark, small, runs=1, warehouse=wh())
    assert spark.table("music_test.users").count() < 2 * second  # the refresh starts from empty tables
