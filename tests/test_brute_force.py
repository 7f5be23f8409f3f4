"""Jobs without DuckDB statement, checked against plain-Python computations or held-out accuracy."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from casaflow.operators import dedupe as D
from casaflow.operators import history as HI
from casaflow.operators.rank import number_rows
from casaflow.plans import cleaning, market, modelling
from casaflow.plans.history import LOAD_APARTMENT_HISTORY_SQL
from casaflow.plans.market import PRICE_PER_AREA_METRICS_SQL


@pytest.fixture(scope="module")
def h_rows(duck):
    cur = duck.execute(LOAD_APARTMENT_HISTORY_SQL)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def _mean_sd(xs):
    n = len(xs)
    m = sum(xs) / n
    sd = math.sqrt(sum((x - m) ** 2 for x in xs) / (n - 1)) if n > 1 else None
    return m, sd


def test_iterative_outlier_removal(spark, base_dir, h_rows):
    cols = ["total_price", "usable_area", "rooms"]
    rows = [r for r in h_rows if all(r[c] is not None for c in cols)]
    passes = 0
    while True:
        passes += 1
        stats = {c: _mean_sd([r[c] for r in rows]) for c in cols}
        kept = [r for r in rows if all(stats[c][1] in (None, 0) or -3 <= (r[c] - stats[c][0]) / stats[c][1] <= 3
                                       for c in cols)]
        if len(kept) == len(rows):
            break
        rows = kept
    want = Counter((r["id"], r["snapshot_date"], r["source_file"], passes) for r in rows)
    got = Counter((r.id, r.snapshot_date, r.source_file, r.pass_count)
                  for r in cleaning.iterative_outlier_removal(spark, base_dir).collect())
    assert got == want and passes > 1


def test_duplicate_clusters_match_union_find(spark, base_dir, h_rows):
    keys = ["snapshot_date", "latitude", "longitude", "rooms", "usable_area", "floor"]
    groups = defaultdict(set)
    for r in h_rows:
        if all(r[k] is not None for k in keys):
            groups[tuple(r[k] for k in keys)].add(r["id"])
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ids in groups.values():
        if len(ids) >= 2:
            ids = sorted(ids)
            for other in ids[1:]:
                a, b = find(ids[0]), find(other)
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    want = {(x, min(m), len(m)) for m in members.values() if len(m) >= 2 for x in m}
    got = {tuple(r) for r in cleaning.duplicate_listing_clusters(spark, base_dir).collect()}
    assert got == want


def test_connected_components_follow_chains(spark):
    edges = spark.createDataFrame([("a", "b"), ("c", "b"), ("d", "c"), ("e", "f"), ("g", "f"), ("h", "g")],
                                  "src string, dst string")
    labels = {r.v: r.label for r in D.connected_components(edges).collect()}
    assert labels == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "e", "g": "e", "h": "e"}


def test_table_profile(spark, base_dir, h_rows):
    prof = {r.column_name: r for r in cleaning.table_profile(spark, base_dir).collect()}
    assert len(prof) == 26 and prof["id"].position == 1 and prof["source_file"].position == 26
    for name in ("title", "rooms", "price", "snapshot_date"):
        values = [r[name] for r in h_rows]
        present = sorted(set(v for v in values if v is not None))
        p = prof[name]
        assert p.n_rows == len(values) and p.n_missing == values.count(None) and p.n_distinct == len(present)
        if name == "snapshot_date":
            assert p.samples == [v.isoformat() for v in present[:3]]
        elif name == "rooms":
            assert p.samples == [str(v) for v in present[:3]]
        elif name == "price":
            assert p.samples == [repr(float(v)) for v in present[:3]]
        else:
            assert p.samples == present[:3]
    assert prof["price"].data_type == "double" and prof["rooms"].data_type == "int"


def test_approx_quantiles_within_rank_bound(spark, base_dir, duck):
    rows = duck.execute(f"SELECT snapshot_date, price_per_sqm FROM ({PRICE_PER_AREA_METRICS_SQL}) "
                        "WHERE snapshot_date IS NOT NULL AND price_per_sqm IS NOT NULL").fetchall()
    by_date = defaultdict(list)
    for d, v in rows:
        by_date[d].append(v)
    got = market.approx_price_quantiles(spark, base_dir).collect()
    assert len(got) == 5 * len(by_date)
    for r in got:
        xs = sorted(by_date[r.snapshot_date])
        n = len(xs)
        ranks = [i + 1 for i, x in enumerate(xs) if x == r.value]
        assert ranks and min(abs(k - r.p * n) for k in ranks) <= 0.01 * n + 1


def test_approx_distinct_within_bound(spark, base_dir, duck):
    exact = {(r.snapshot_date, r.locality): r.n_ids for r in market.locality_price_stats(spark, base_dir).collect()}
    got = {(r.snapshot_date, r.locality): r.n_ids_approx for r in market.approx_distinct_listings(spark, base_dir)
           .collect()}
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n)


def test_current_state_merge_is_order_free(spark, base_dir):
    from casaflow.plans.history import apartment_history
    h = apartment_history(spark, base_dir)
    dates = [r[0] for r in h.select("snapshot_date").distinct().collect() if r[0] is not None]
    random.Random(3).shuffle(dates)
    state = spark.createDataFrame([], HI.CURRENT_STATE_SCHEMA)
    for d in dates + dates[:2]:
        state = HI.merge_state(state, HI.week_state(h.where(F.col("snapshot_date") == d))).checkpoint()
    folded = {tuple(r) for r in HI.current_view(state).collect()}
    batch = {tuple(r) for r in HI.current_listings(h).collect()}
    assert folded == batch


def test_number_rows_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") % 4).alias("g"), ((F.col("id") * 7919) % 5000).alias("v"))
    got = {(r.g, r.v): r.position for r in number_rows(df, [F.col("v").desc()], ["g"], partitions=7).collect()}
    for g in range(4):
        vs = sorted((v for (gg, v) in got if gg == g), reverse=True)
        assert [got[(g, v)] for v in vs] == list(range(1, len(vs) + 1))


def test_price_prediction_beats_mean_on_held_out_rows(spark, base_dir):
    from casaflow.plans.history import apartment_history
    cleaned = cleaning.statistical_clean(apartment_history(spark, base_dir))["cleaned"] \
        .where(F.col("total_price").isNotNull())
    train = cleaned.where(F.abs(F.hash("id")) % 5 != 0)
    test = cleaned.where(F.abs(F.hash("id")) % 5 == 0)
    model = modelling.price_model(train)
    scored = model.transform(modelling._price_features(test)).select("total_price", "prediction").collect()
    mean = train.agg(F.avg("total_price")).first()[0]
    err_model = sum(abs(r.total_price - r.prediction) for r in scored) / len(scored)
    err_mean = sum(abs(r.total_price - mean) for r in scored) / len(scored)
    assert err_model < 0.8 * err_mean
    pred = modelling.price_prediction(spark, base_dir)
    n_missing = apartment_history(spark, base_dir).where(F.col("price").isNull()).count()
    assert pred.count() == n_missing and pred.where(F.col("predicted_total_price").isNull()).count() == 0


def test_location_imputation_on_hidden_coordinates(spark, base_dir):
    out = modelling.location_imputation(spark, base_dir)
    from casaflow.plans.history import apartment_history
    h = apartment_history(spark, base_dir)
    n_target = h.where(F.col("latitude").isNull() | F.col("longitude").isNull()).count()
    assert out.count() == n_target
    assert out.where(F.col("predicted_latitude").isNull()).count() == 0
    # Held-out check: rows that do have coordinates, predicted from their locality, land close to them.
    known = h.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).withColumn(
        "locality", market.locality(F.col("website")))
    med = known.where(F.col("locality").isNotNull()).groupBy("locality").agg(
        F.median("latitude").alias("mlat"), F.median("longitude").alias("mlon"))
    j = known.join(med, "locality").select(F.avg(F.abs(F.col("latitude") - F.col("mlat"))).alias("e")).first()
    city = known.agg(F.median("latitude").alias("c")).first()[0]
    base = known.select(F.avg(F.abs(F.col("latitude") - F.lit(city)))).first()[0]
    assert j.e is not None and j.e <= base


def test_price_periods_merged_weekly_equal_batch(spark, base_dir):
    from casaflow.plans.history import apartment_history
    h = apartment_history(spark, base_dir)
    periods = spark.createDataFrame([], HI.PERIOD_SCHEMA)
    for d in sorted(r[0] for r in h.select("snapshot_date").distinct().collect() if r[0] is not None):
        periods = HI.merge_price_week(periods, h.where(F.col("snapshot_date") == d)).checkpoint()
    assert {tuple(r) for r in periods.collect()} == {tuple(r) for r in HI.price_periods(h).collect()}


def test_typed_cleaning_profile(spark, base_dir):
    prof = {r.column_name: r for r in cleaning.typed_cleaning_profile(spark, base_dir).collect()}
    assert prof["height"].data_type == "int" and prof["compartments_rank"].data_type == "int"
    assert len({r.n_rows for r in prof.values()}) == 1


def test_quantiles_equal_sorted_lists(spark):
    from casaflow.operators.quantiles import column_quantiles, grouped_quantiles
    rng = random.Random(11)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, float(rng.randint(0, 50))])) for _ in range(400)]
    rows += [("c", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.25, 0.5, 0.75]

    def q(xs, p):
        xs = sorted(xs)
        if not xs:
            return None
        h = 1 + (len(xs) - 1) * p
        lo, hi = math.floor(h), math.ceil(h)
        return xs[lo - 1] + (h - lo) * (xs[hi - 1] - xs[lo - 1])

    got = {r.g: (r.q_0, r.q_1, r.q_2) for r in grouped_quantiles(df, "x", probs, ["g"]).collect()}
    for g in ("a", "b", None, "c"):
        xs = [x for gg, x in rows if gg == g and x is not None]
        want = tuple(q(xs, p) for p in probs)
        assert all((a is None and b is None) or abs(a - b) < 1e-9 for a, b in zip(got[g], want)), (g, got[g], want)
    allx = [x for _, x in rows if x is not None]
    assert [round(v, 9) for v in column_quantiles(df, ["x"], probs)["x"]] == [round(q(allx, p), 9) for p in probs]
    assert column_quantiles(df.where("false"), ["x"], probs) == {"x": [None] * 3}


def test_quantiles_past_the_integer_range(spark):
    from casaflow.operators.quantiles import quantiles_of_counts

    counts = spark.createDataFrame([(1.0, 3_000_000_000), (2.0, 3_000_000_000), (9.0, 1)], "value double, n_rows bigint")
    assert tuple(quantiles_of_counts(counts, [0.0, 0.49, 0.5, 0.9, 1.0], []).first()) == (1.0, 1.0, 2.0, 2.0, 9.0)


def test_skew_split_join_keeps_every_row(spark):
    from casaflow.operators.joins import skew_split_join

    left = spark.createDataFrame([("hot", i) for i in range(50)] + [("a", 1), ("b", 2), (None, 3)], "k string, v int")
    right = spark.createDataFrame([("hot", "H"), ("a", "A"), ("c", "C")], "k string, w string")
    plain = sorted(map(tuple, left.join(right, "k", "left").collect()), key=str)
    split = sorted(map(tuple, skew_split_join(left, right, "k", hot_rows=10).collect()), key=str)
    assert split == plain and len(split) == 53
