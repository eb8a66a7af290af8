"""Feed scope, normalisation, quarantine and warehouse merges on hand-built records."""

import datetime as dt

from pyspark.sql import functions as F

from builders import table
from pitchside.operators import feed as fd
from pitchside.operators import warehouse as wh

T0 = dt.datetime(2026, 1, 5, 2, 0)


def _player(run, offset, pos, **kw):
    row = {"sync_run": run, "page_offset": offset, "page_pos": pos,
           "fetched_at": T0 + dt.timedelta(days=run - 1, seconds=pos)}
    row.update(kw)
    return row


def test_scope_cuts_at_first_bad_page_and_collapses_copies(spark):
    records = table(spark, "player_feed", [
        _player(1, 0, 0, source_player_id=1), _player(1, 0, 0, source_player_id=1),
        _player(1, 100, 0, source_player_id=2),
        _player(1, 200, 0, source_player_id=3),   # on the error page
        _player(1, 300, 0, source_player_id=4),   # valid page after the error page
        _player(2, 0, 5, source_player_id=5),     # run without a pages row for this page
    ])
    pages = table(spark, "feed_pages", [
        {"sync_run": 1, "page_offset": 0, "status": "ok", "landed_at": T0},
        {"sync_run": 1, "page_offset": 200, "status": "error", "landed_at": T0},
        {"sync_run": 1, "page_offset": 300, "status": "ok", "landed_at": T0},
    ])
    got = sorted((r.source_player_id, r.ingest_seq)
                 for r in fd.player_feed_scope(records, pages).collect())
    assert got == [(1, 0), (2, 100), (5, 5)]


def test_rules_in_order(spark):
    records = table(spark, "player_feed", [
        _player(1, 0, 0, source_player_id=1, rating=100.1),
        _player(1, 0, 1, source_player_id=None, name="x" * 256),
        _player(1, 0, 2, source_player_id=3, birth_date="2000-13-40T00:00:00"),
        _player(1, 0, 3, source_player_id=4, xtv_change_12m_perc=10000.0),
        _player(1, 0, 4, source_player_id=5, rating=None, contract_expiry="2027-06-30"),
        _player(1, 0, 5, source_player_id=6, nationality1="n" * 101, gbe_score=101,
                birth_date="2001-02-29"),
    ])
    got = {r.page_pos: r.errors for r in fd.rejected_players(records.withColumn(
        "ingest_seq", records.page_pos.cast("long"))).collect()}
    assert got == {0: ["rating_range"], 1: ["missing_id", "name_too_long"],
                   2: ["bad_birth_date"], 3: ["value_overflow"],
                   5: ["text_too_long", "bad_birth_date", "gbe_score_range"]}


def test_normalisation(spark):
    records = table(spark, "player_feed", [
        _player(1, 0, 0, source_player_id=1, first_position="CB", agency_verified="TRUE",
                team_history="[]", birth_date="1999-05-06T00:00:00", rating=71.25),
        _player(1, 0, 1, source_player_id=2, first_position="XX", agency_verified="yes",
                team_history="{bad", rating=64.35),
        _player(1, 0, 2, source_player_id=3, first_position="  ", agency_verified=None),
    ]).withColumn("ingest_seq", F.lit(0))
    rows = {r.source_player_id: r for r in fd.normalize_players(records).collect()}
    assert (rows[1].first_position, rows[1].first_position_full) == ("CB", "Centre-Back")
    assert (rows[2].first_position, rows[2].first_position_full) == ("XX", "XX")
    assert (rows[3].first_position, rows[3].first_position_full) == (None, None)
    assert [rows[i].agency_verified for i in (1, 2, 3)] == [True, False, None]
    assert [rows[i].team_history for i in (1, 2)] == ["[]", None]
    assert rows[1].birth_date == dt.date(1999, 5, 6)
    assert str(rows[1].rating) == "71.3" and str(rows[2].rating) == "64.4"


def test_team_list_decoding(spark):
    feed = table(spark, "competition_feed", [
        {"feed_run": 1, "array_pos": i, "landed_at": T0, "source_competition_id": i, "teams": t}
        for i, t in enumerate(['[]', '{bad', '[{"team_id": 1, "team_name": "A"}]',
                               '"[{\\"team_id\\": 2, \\"team_name\\": \\"B\\"}]"', None, '"x"'])])
    got = {r.array_pos: (r.teams_data, r.team_count)
           for r in fd.normalize_competitions(feed).collect()}
    assert got[0] == (None, None) and got[1] == (None, None) and got[4] == (None, None)
    assert got[2][1] == 1 and got[3] == ('[{"team_id": 2, "team_name": "B"}]', 1)
    assert got[5] == (None, None)


def test_countries_latest_name(spark):
    feed = table(spark, "competition_feed", [
        {"feed_run": 1, "array_pos": 0, "landed_at": T0, "source_country_id": 1, "country_name": "Old"},
        {"feed_run": 2, "array_pos": 0, "landed_at": T0, "source_country_id": 1, "country_name": "New"},
        {"feed_run": 2, "array_pos": 1, "landed_at": T0, "source_country_id": 0, "country_name": "Zero"},
        {"feed_run": 2, "array_pos": 2, "landed_at": T0, "source_country_id": 2, "country_name": ""},
    ])
    rows = wh.countries(feed).collect()
    assert [(r.source_country_id, r.country_name) for r in rows] == [(1, "New")]


def test_merge_audit_and_changes(spark):
    """Run 1 holds player 1 (60, agency X); run 2 brings (61, X), (62, NULL), 2 at 70 and a bad 2."""
    rows = [
        _player(1, 0, 0, source_player_id=1, rating=60.0, agency="X"),
        _player(2, 0, 0, source_player_id=1, rating=61.0, agency="X"),
        _player(2, 0, 1, source_player_id=1, rating=62.0, agency=None),
        _player(2, 0, 2, source_player_id=2, rating=70.0),
        _player(2, 0, 3, source_player_id=2, rating=101.0),
    ]
    records = table(spark, "player_feed", rows)
    pages = table(spark, "feed_pages", [
        {"sync_run": r, "page_offset": 0, "status": "ok", "landed_at": T0} for r in (1, 2)])
    scope = fd.player_feed_scope(records, pages)
    comps = table(spark, "competition_feed", []).limit(0)
    comp_table = wh.competitions_table(comps, wh.countries(comps))
    players = {r.source_player_id: r for r in
               wh.players_table(wh.player_records(scope), comp_table).collect()}
    assert (str(players[1].rating), players[1].agency) == ("62.0", None)
    assert str(players[2].rating) == "70.0"
    assert players[1].created_at == rows[0]["fetched_at"]
    audit = {r.sync_run: r for r in wh.sync_run_audit(scope, pages).collect()}
    assert (audit[2].records_fetched, audit[2].records_inserted, audit[2].records_updated,
            audit[2].records_failed) == (4, 1, 2, 1)
    assert audit[2].failed_sample == [3]
    changes = wh.player_changes(wh.player_records(scope)).collect()
    assert [(c.source_player_id, c.change_type, c.old_value, c.new_value) for c in changes] == [
        (1, "rating_change", '{"rating":60.0}', '{"rating":62.0}')]


def test_surrogate_keys_stable_and_unique(spark):
    from pitchside.functions.ordering import assign_keys
    keys = spark.range(0, 5000).selectExpr("id * 7 AS k")
    first = assign_keys(keys, ["k"], "kid")
    again = assign_keys(keys, ["k"], "kid")
    a = {r.k: r.kid for r in first.collect()}
    assert a == {r.k: r.kid for r in again.collect()}
    assert len(set(a.values())) == 5000
    more = spark.range(0, 6000).selectExpr("id * 7 AS k")
    later = {r.k: r.kid for r in assign_keys(more, ["k"], "kid", first).collect()}
    assert all(later[k] == v for k, v in a.items())
    assert len(set(later.values())) == 6000


def test_number_rows_matches_brute_force(spark):
    from pitchside.functions.ordering import number_rows
    df = spark.range(0, 3000).selectExpr("id", "(id * 37) % 101 AS v").repartition(7)
    got = {r.id: r.n for r in number_rows(df, ["v", "id"], "n", partitions=5).collect()}
    want = {i: n + 1 for n, i in enumerate(sorted(range(3000), key=lambda i: ((i * 37) % 101, i)))}
    assert got == want
