"""Jobs over the stored feed tables, checked against DuckDB SQL and a brute-force parse."""

from __future__ import annotations

import ast
import json
import math
import os
import re
import unicodedata

import duckdb
import pandas as pd
import pytest

from ludica.plans import catalog as cat
from ludica.plans import crawl, jobs

JOBS = {
    "dedup_keep_first": jobs.dedup_keep_first,
    "checkpoint_batches": crawl.checkpoint_batches,
    "detail_fetch_outcomes": jobs.detail_fetch_outcomes,
    "late_arrivals": jobs.late_arrivals,
    "quarantine_bad_fetches": jobs.quarantine_bad_fetches,
    "ingest_list_pages": jobs.ingest_list_pages,
    "append_new_games": jobs.append_new_games,
    "pending_details": jobs.pending_details,
    "duplicate_audit": jobs.duplicate_audit,
    "detail_drift": jobs.detail_drift,
}


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp) or hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        ts = ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo is not None else ts
        return ts.isoformat()
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    if isinstance(v, float):
        return f"{v:.6f}"
    return str(v)


def _rows(df: pd.DataFrame, cols):
    return sorted(tuple(_cell(v) for v in row) for row in df[cols].astype(object).itertuples(index=False))


@pytest.fixture(scope="module")
def duck(sf_small):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("list_snapshot", "list_pages", "detail_fetches", "store_pages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(sf_small, t)}.parquet'")
    return con


def _literal(text):
    if text is None:
        return None
    for parse in (ast.literal_eval, json.loads, lambda s: ast.literal_eval(re.sub(r"([{,]\s*)([A-Za-z_]\w*)\s*:", r"\1'\2':", s))):
        try:
            return parse(text)
        except (ValueError, SyntaxError, json.JSONDecodeError, TypeError, MemoryError, RecursionError):
            continue
    return None


def _names(value, path=("name",), fallback=None):
    out = []
    for e in value if isinstance(value, list) else []:
        if not isinstance(e, dict):
            continue
        x = e
        for k in path:
            x = x.get(k) if isinstance(x, dict) else None
        if x is None and fallback:
            x = e.get(fallback)
        if x is not None:
            out.append(x)
    return out


def test_listed_games_match_a_python_parse(spark, sf_small):
    """Every listed game's lists and counters equal an independent literal_eval / json parse."""
    snap = pd.read_parquet(os.path.join(sf_small, "list_snapshot.parquet")).sort_values("row_no").drop_duplicates("id")
    expected = {}
    for r in snap.itertuples():
        esrb = _literal(r.esrb_rating)
        status = _literal(r.added_by_status)
        expected[r.id] = (
            _names(_literal(r.genres)), _names(_literal(r.platforms), ("platform", "name")),
            _names(_literal(r.stores), ("store", "name"), "name"), [t.strip() for t in _names(_literal(r.tags)) if t.strip()],
            esrb.get("name") if isinstance(esrb, dict) else None,
            sum(int((status or {}).get(k) or 0) for k in ("yet", "owned", "beaten", "toplay", "dropped", "playing")) if isinstance(status, dict) else 0,
        )
    got = cat.listed_games(spark, sf_small).filter("source = 'snapshot'").toPandas()
    assert len(got) == len(expected)
    for r in got.itertuples():
        stores = list(r.store_list) if r.store_list is not None else []
        assert (list(r.genres_list), list(r.platforms_list), stores, list(r.tags_list), r.esrb_rating_list, r.status_total) == expected[r.rawg_id]


def test_catalog_invariants(spark, sf_small):
    c = cat.catalog(spark, sf_small)
    assert c.count() == c.select("rawg_id").distinct().count()
    assert c.filter("store_list IS NULL OR size(store_list) = 0").count() == 0
    listed = cat.listed_games(spark, sf_small)
    assert c.join(listed, "rawg_id", "left_anti").count() == 0


def test_genre_ratings_match_the_catalog_lists(spark, sf_small):
    jobs.register_warehouse(spark, sf_small, "games_db_test")
    assert spark.table("games_db_test.games").count() == cat.catalog(spark, sf_small).count()
    fold = lambda label: "".join(c for c in unicodedata.normalize("NFD", label.strip().casefold()) if not unicodedata.combining(c))
    ratings = {}
    for row in cat.catalog(spark, sf_small).select("genres_list", "user_rating").collect():
        if row.user_rating is not None:
            for genre in {fold(g) for g in row.genres_list or [] if g and g.strip()}:
                ratings.setdefault(genre, []).append(row.user_rating)
    expected = {genre: (sum(r) / len(r), len(r)) for genre, r in ratings.items() if len(r) >= 20}
    got = {fold(r.genre_name): (r.avg_rating, r.nb_games) for r in jobs.genre_ratings(spark, sf_small).collect()}
    assert got.keys() == expected.keys()
    for genre, (mean, count) in expected.items():
        assert got[genre][1] == count and abs(got[genre][0] - mean) <= 0.005 + 1e-9


def _first_usable_payloads(sf_small):
    fetches = pd.read_parquet(os.path.join(sf_small, "detail_fetches.parquet")).drop_duplicates("fetch_id").sort_values("fetch_id")
    first = {}
    for r in fetches.itertuples():
        if r.http_status != 200 or r.payload is None:
            continue
        try:
            p = json.loads(r.payload)
        except json.JSONDecodeError:
            continue
        if isinstance(p, dict) and isinstance(p.get("id"), int) and not isinstance(p.get("id"), bool):
            first.setdefault(p["id"], p)
    return first


def test_details_match_a_python_parse(spark, sf_small):
    expected = _first_usable_payloads(sf_small)
    got = {r["rawg_id"]: r for r in jobs.flatten_details(spark, sf_small).collect()}
    assert set(got) == set(expected)
    for k, p in expected.items():
        g = got[k]
        assert list(g["genres"]) == _names(p.get("genres")) and list(g["developers"]) == _names(p.get("developers"))
        assert list(g["platforms"]) == _names(p.get("platforms"), ("platform", "name"))
        esrb = p.get("esrb_rating")
        assert g["esrb_rating"] == (esrb.get("name") if isinstance(esrb, dict) else None)
        assert g["name"] == p.get("name") and g["suggestions_count"] == p.get("suggestions_count")


def test_rank_tests_match_pandas(spark, sf_small):
    full = cat.full_catalog(spark, sf_small).toPandas()
    pairs = full[full.platforms_count.notna() & full.user_rating.notna()]
    rho = pairs.platforms_count.rank().corr(pairs.user_rating.rank())
    assert jobs.spearman_test(spark, sf_small).first()["rho"] == pytest.approx(rho, abs=1e-12)
    vals = full[full.avg_playtime_hours.notna()]
    ranks = vals.avg_playtime_hours.rank()
    n1 = int((vals.is_multiplayer == 1).sum())
    u = ranks[vals.is_multiplayer == 1].sum() - n1 * (n1 + 1) / 2
    assert jobs.mann_whitney_test(spark, sf_small).first()["u"] == pytest.approx(u)


def test_studio_counts_match_the_catalog(spark, sf_small):
    c = cat.catalog(spark, sf_small).toPandas()
    expected = {}
    for role, col in (("developer", "developers"), ("publisher", "publishers")):
        pairs = {(r.rawg_id, s.strip().casefold()) for r in c.itertuples() for s in getattr(r, col) if s.strip()}
        for _, label in pairs:
            expected[(role, label)] = expected.get((role, label), 0) + 1
    got = {(r["role"], r["studio_name"].casefold()): r["nb_games"] for r in jobs.studio_game_counts(spark, sf_small).collect()}
    assert got == expected
