"""Changes to a loaded warehouse, unique keys, and the profile of raw keys."""

import json
from collections import Counter

import pytest

from tunedeck import jobs, schemas
from tunedeck.operators import star
from tunedeck.plans import pipeline
from tunedeck.sources.inputs import Inputs


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def rows(table):
    return Counter(map(str, table.collect()))


def test_unique_star_is_sorted_in_shares_of_bounded_size(spark, odd, monkeypatch):
    parts, one_row = [], star.one_row_per_play
    monkeypatch.setattr(pipeline, "PLAYS_PER_TASK", 100)
    monkeypatch.setattr(star, "one_row_per_play", lambda rows, n: parts.append((n, one_row(rows, n).rdd.getNumPartitions())) or one_row(rows, n))
    jobs.unique_key_star(spark, odd)
    (wanted, got), n_plays = parts[0], star.plays(Inputs(spark, odd).play_log).count()
    assert wanted == got == n_plays // 100 + 1 > 1


def test_unique_star_keeps_the_first_row_of_each_play(spark, odd):
    def order(r):
        return [(v is None, v or 0) for v in (r.song_id, r.artist_id, r.user_id, r.level, r.location, r.user_agent)]

    first = {}
    for r in jobs.build_songplay(spark, odd).collect():
        if r.songplay_id not in first or order(r) < order(first[r.songplay_id]):
            first[r.songplay_id] = r
    assert rows(jobs.unique_key_star(spark, odd)) == Counter(map(str, first.values()))


def test_key_profile_of_log_lines_matches_a_json_parser(spark, odd):
    names = {str: "string", bool: "boolean", type(None): "null", list: "array", dict: "object", int: "number", float: "number"}
    want = Counter()
    for r in Inputs(spark, odd).log_lines.select("line").collect():
        try:
            record = json.loads(r.line or "")
        except ValueError:
            continue
        want.update((k, names[type(v)]) for k, v in record.items())
    got = jobs.raw_key_profile(spark, odd).where("source = 'log_lines'").collect()
    assert {(r.json_key, r.value_type): r.objects for r in got} == dict(want)
    assert {r.json_key for r in got if r.is_loaded} == set(schemas.EVENT_JSON_KEYS)
