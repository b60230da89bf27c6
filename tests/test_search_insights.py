"""Search insights against plain Python versions and against data made from known answers.

All visits, clicks and terms are made up for the tests.
"""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from searchlens.plans import attribution
from searchlens.plans.anomalies import term_anomalies
from searchlens.plans.attribution import path_attribution, search_walks
from searchlens.plans.audit import audit_days
from searchlens.plans.click_model import fit_click_model, result_showings
from searchlens.plans.group_comparison import KPIS, compare_groups, visitor_figures
from searchlens.plans.intents import intent_groups
from searchlens.plans.report import search_kpis
from searchlens.plans.search_paths import frequent_paths, session_steps
from searchlens.plans.spelling import spelling_variants
from searchlens.plans.suggestions import suggestions
from searchlens.plans.term_visitors import summarise_days, term_visitors
from searchlens.runtime import fresh_dir
from searchlens.sources.sessions import has_hostname
from searchlens.streaming.events import read_event_sessions, start_event_stream
from tests.samples import HOST, blank, buy, click, hit, session, sessions_df, seven_sessions, show
from tests.test_trend_funnel import HISTORY, _row

SHOWN = "sku string, position int, clicked boolean"


def results(n, term, *skus):
    return hit(n, f"/busca?q={term}", products=show(*skus))


# --- click model ------------------------------------------------------------------------


def test_showings_of_a_visit(spark):
    visit = session("1", 1, "20260510", None, [
        hit(1, "/", "botas"),
        results(2, "botas", "b1", None, "b2", "b1"),
        results(3, "botas", "b2", "b3"),
        hit(4, "/busca?q=botas", products=click("b2")),
        hit(5, "/p/b9", products=show("b9")),
        hit(6, "/", "meias"),
        results(7, "meias", "b2"),
    ])
    rows = sessions_df(spark, [visit, visit, session("2", 1, "20260510", None, None)])
    once = [("b1", 1, False), ("b2", 3, True), ("b3", 2, False), ("b2", 1, False)]
    assert Counter(map(tuple, result_showings(rows).collect())) == Counter(once * 2)


def most_likely(rows, rounds=30_000):
    """Appeal by expectation maximisation, with the two added showings per product."""
    skus, places = sorted({r[0] for r in rows}), sorted({r[1] for r in rows} | {1})
    shown, clicked = np.zeros((2, len(skus), len(places)))
    for sku, place, hit_ in rows:
        shown[skus.index(sku), places.index(place)] += 1
        clicked[skus.index(sku), places.index(place)] += hit_
    shown[:, 0] += 2
    clicked[:, 0] += 1
    appeal, seen = np.full(len(skus), 0.5), np.full(len(places), 0.5)
    seen[0] = 1
    for _ in range(rounds):
        missed = (shown - clicked) / (1 - np.outer(appeal, seen))
        liked = clicked + missed * np.outer(appeal, 1 - seen)
        looked = clicked + missed * np.outer(1 - appeal, seen)
        appeal, seen = liked.sum(1) / shown.sum(1), np.where(shown.sum(0) > 0, looked.sum(0) / shown.sum(0), 0)
        seen[0] = 1
    return dict(zip(skus, appeal)), dict(zip(places, seen))


def test_click_model_is_the_most_likely_one(spark):
    choose = random.Random(2)
    rows = [(f"s{choose.randrange(6)}", choose.choice([1, 1, 2, 3, 5]), False) for _ in range(160)]
    rows = [(sku, p, p != 5 and choose.random() < (0.2 + int(sku[1]) / 8) / p) for sku, p, _ in rows]
    rows += [("rare", 4, True)]  # the only showing at its position is clicked
    model = fit_click_model(spark.createDataFrame(rows, SHOWN))
    appeal, seen = most_likely(rows)
    found = {r.sku: r for r in model.appeal.collect()}
    assert {s: (r.shown, r.clicked) for s, r in found.items()} == {
        s: (sum(x[0] == s for x in rows), sum(x[0] == s and x[2] for x in rows)) for s in appeal}
    for sku, value in appeal.items():
        assert found[sku].appeal == pytest.approx(value, rel=0.01)
    for r in model.seen.collect():
        assert r.seen == pytest.approx(seen[r.position], rel=0.02, abs=1e-3)


def test_click_model_recovers_a_known_position_bias(spark):
    rng = np.random.default_rng(1)
    seen, appeal = [1, 0.6, 0.35, 0.2], rng.uniform(0.1, 0.9, 30)
    sku, place = rng.integers(0, 30, 60_000), rng.integers(0, 4, 60_000)
    # better products stand higher, which fools a plain click rate
    place = np.where(rng.random(60_000) < appeal[sku], 0, place)
    clicked = rng.random(60_000) < np.take(seen, place) * appeal[sku]
    rows = list(zip(map(str, sku.tolist()), (place + 1).tolist(), clicked.tolist()))
    model = fit_click_model(spark.createDataFrame(rows, SHOWN))
    assert [r.seen for r in model.seen.orderBy("position").collect()] == pytest.approx(seen, abs=0.03)
    assert all(abs(r.appeal - appeal[int(r.sku)]) < 0.1 for r in model.appeal.collect())


def test_click_model_without_showings(spark):
    model = fit_click_model(spark.createDataFrame([], SHOWN))
    assert model.appeal.count() == 0 and [tuple(r) for r in model.seen.collect()] == [(1, 1.0)]


# --- spelling -----------------------------------------------------------------------------


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_every_close_pair_of_terms_is_found(spark):
    choose = random.Random(4)
    terms = {"".join(choose.choices("ab-", k=choose.randint(0, 6))) for _ in range(90)}
    for size in (30, 59, 60, 61, 62, 63, 90):  # long terms, also where one index takes over from the other
        long = "".join(choose.choices("abcdef", k=size))
        terms.add(long)
        for _ in range(12):
            text = list(long)
            for _ in range(choose.randint(1, 3)):
                place = choose.randrange(len(text))
                text[place : place + choose.randint(0, 1)] = choose.choice(["", "x", "y"])
            terms.add("".join(text))
    uses = {term: choose.randint(1, 6) for term in sorted(terms)}
    want = {}
    for a in uses:
        near = [(edit_distance(a, b), -uses[b], b) for b in uses if a and b and uses[b] > uses[a]]
        for rank, (distance, less, b) in enumerate(sorted(x for x in near if x[0] <= 2), 1):
            want[a, b] = (rank, distance, uses[a], -less)
    found = spelling_variants(spark.createDataFrame(list(uses.items()), "search string, sessions long")).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == want and len(found) == len(want)


# --- group comparison ------------------------------------------------------------------------


def test_visitor_figures(spark):
    mobile = session("1", 1, "20260510", 20, [hit(1, "/", "botas", host="m.shop.example")])
    clicked = session("1", 2, "20260511", None, [hit(1, "/", "botas"), hit(2, "/busca?q=botas", products=click("b"))])
    returned = session("2", 1, "20260510", -5, [hit(1, "/", products=blank())])
    empty = session("3", 1, "20260510", None, None)
    found = visitor_figures(sessions_df(spark, [mobile, clicked, returned, empty]), has_hostname(r"^m\."))
    assert {tuple(r) for r in found.collect()} == {
        ("1", True, 1.0, 1.0, 20.0, 1.0), ("2", False, 0.0, 0.0, -5.0, 0.0), ("3", False, 0.0, 0.0, 0.0, 0.0)}


def test_intervals_are_those_of_drawing_anew(spark):
    rng = np.random.default_rng(8)
    rows = []
    for in_a, n in ((True, 4000), (False, 9000)):
        revenue = np.where(rng.random(n) < 0.2, np.round(rng.exponential(50, n), 2), 0)
        searched = rng.random(n) < 0.5
        rows += [(in_a, float(s), float(s and r > 20), float(r), float(r > 0)) for s, r in zip(searched, revenue)]
    visitors = spark.createDataFrame(rows, "in_a boolean, " + ", ".join(f"{k} double" for k in KPIS))
    found = compare_groups(visitors)
    for r, again in zip(found.collect(), compare_groups(visitors.repartition(7)).collect()):
        assert tuple(r[1:]) == pytest.approx(tuple(again[1:]))
    figures = {g: np.array([r[1:] for r in rows if r[0] == g]) for g in (True, False)}
    for k, r in enumerate(found.collect()):
        a, b = figures[True][:, k], figures[False][:, k]
        assert (r.kpi, r.group_a, r.group_b) == (KPIS[k], pytest.approx(a.mean()), pytest.approx(b.mean()))
        # large groups: the normal interval, nearly
        half = 1.96 * math.sqrt(a.var() / len(a) + b.var() / len(b))
        assert r.low == pytest.approx(r.difference - half, abs=0.1 * half)
        assert r.high == pytest.approx(r.difference + half, abs=0.1 * half)


def test_an_empty_group_has_no_figures(spark):
    visitors = spark.createDataFrame([(False, 1.0, 0.0, 2.0, 1.0)], "in_a boolean, " + ", ".join(f"{k} double" for k in KPIS))
    assert [tuple(r[1:]) for r in compare_groups(visitors, draws=10).collect()] == [
        (None, x, None, None, None) for x in (1.0, 0.0, 2.0, 1.0)]
    assert {tuple(r[1:]) for r in compare_groups(visitors.limit(0), draws=10).collect()} == {(None,) * 5}


# --- anomalies ----------------------------------------------------------------------------------


def test_unusual_days_of_a_term(spark):
    days = [(date(2026, 4, 6) + timedelta(days=i)) for i in range(28)]
    weekly = {d: 3 * d.weekday() for d in days}
    spike = {d: 40 if d == days[10] else weekly[d] for d in days}
    choose = random.Random(6)
    noisy = {d: choose.choice([0, 1, 2, 2, 3, 12]) for d in days}
    counts = {"weekly": weekly, "spike": spike, "noisy": noisy, "": {days[3]: 9}}
    rows = [_row(d.strftime("%Y%m%d"), [(t, 1, 0, None, None)] * 2 + [(None, 1, 0, None, None)])
            for t, found in counts.items() for d, n in found.items() for _ in range(n)]
    rows.append(_row(days[0].strftime("%Y%m%d"), []))

    want = set()
    for term, found in counts.items():
        value = {d: found.get(d, 0) for d in days}
        usual = {d: median(v for e, v in value.items() if e.weekday() == d.weekday()) for d in days}
        unit = max(1.4826 * median(abs(value[d] - usual[d]) for d in days), 1)
        want |= {(d.strftime("%Y%m%d"), term, value[d], usual[d], round((value[d] - usual[d]) / unit, 9))
                 for d in days if abs(value[d] - usual[d]) / unit > 3.5}
    found = term_anomalies(spark.createDataFrame(rows, HISTORY)).collect()
    assert {(*r[:4], round(r.score, 9)) for r in found} == want
    assert ("20260416", "spike") in {r[:2] for r in found} and "weekly" not in {r.search for r in found}
    assert term_anomalies(spark.createDataFrame([], HISTORY)).count() == 0


# --- visitors of a term over any days ----------------------------------------------------------------


def test_visitors_who_come_back_count_once(spark):
    def visit(visitor, day, *terms):
        return session(str(visitor), 1, day, None, [hit(n, "/", t) for n, t in enumerate(terms)])

    visits = [visit(v, day, "botas") for day in ("20260510", "20260511", "20260512") for v in range(400)]
    visits += [visit(v, "20260512", "botas", "Meias") for v in range(300, 900)] + [visit(1, "20260513", "luvas", "")] * 2
    path = fresh_dir(spark, "summaries")
    summarise_days(sessions_df(spark, visits), path)
    assert {r.search for r in term_visitors(spark, path, "20260513", "20260513").collect()} == {"luvas", ""}
    found = {r.search: r.visitors for r in term_visitors(spark, path, "20260510", "20260513").collect()}
    assert found == {"botas": pytest.approx(900, rel=0.1), "meias": pytest.approx(600, rel=0.1), "luvas": 1, "": 1}
    summarise_days(sessions_df(spark, [visit(7, "20260513", "gorro")]), path)  # one day again; the others stay
    assert {r.search for r in term_visitors(spark, path, "20260512", "20260513").collect()} == {"botas", "meias", "gorro"}


# --- frequent paths -----------------------------------------------------------------------------------


def test_steps_of_a_visit(spark):
    visit = session("1", 1, "20260510", 9, [
        hit(1, "/", "Botas"), hit(2, "/", "botas"), hit(3, "/busca?q=botas", products=click("b1")),
        hit(4, "/busca?q=botas", "meias", products=click("b1")), hit(5, "/", None, category="search"),
        hit(6, "/fim", products=buy(("b1", 1, 9)), action="6"),
    ])
    rows = session_steps(sessions_df(spark, [visit, session("2", 1, "20260510", None, [hit(1, "/")])])).collect()
    assert [r.steps for r in rows] == [["search:botas", "click", "search:meias", "purchase"]]


def test_frequent_paths_equal_a_count_of_all(spark):
    choose = random.Random(9)
    visits = [choose.choices("abcd", weights=[5, 3, 2, 1], k=choose.randint(1, 7)) for _ in range(200)]
    counts = Counter()
    for steps in visits:
        counts.update({c for n in range(1, 8) for c in itertools.combinations(steps, n)})
    df = spark.createDataFrame([(v,) for v in visits], "steps array<string>")
    for percent in (1, 7):
        want = {(" > ".join(p), len(p), n) for p, n in counts.items() if 100 * n >= percent * len(visits)}
        found = frequent_paths(df, percent).collect()
        assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert frequent_paths(df.limit(0)).count() == 0


# --- suggestions ---------------------------------------------------------------------------------------


def test_suggestions_for_every_beginning(spark):
    choose = random.Random(3)
    terms = ["".join(choose.choices("ab", k=choose.randint(1, 5))) for _ in range(60)] + ["!!!"]
    visits = [(str(choose.randrange(25)), choose.choice(terms)) for _ in range(300)]
    df = sessions_df(spark, [session(v, 1, "20260510", None, [hit(1, "/", t), hit(2, "/", t)]) for v, t in visits])
    visitors = defaultdict(set)
    for visitor, term in visits:
        visitors[term.replace("!", "")].add(visitor)
    want = set()
    for prefix in {t[:n] for t in visitors for n in range(1, len(t) + 1)}:
        best = sorted((-len(v), t) for t, v in visitors.items() if t.startswith(prefix))[:3]
        want |= {(prefix, t, rank, -n) for rank, (n, t) in enumerate(best, 1)}
    assert {tuple(r) for r in suggestions(df, k=3).collect()} == want


# --- sessions from events ---------------------------------------------------------------------------------


def event_sessions_by_hand(events):
    users = defaultdict(set)
    for event_id, ts, user, kind in events:
        if ts is not None and user is not None:
            users[user].add((ts, event_id, kind == "purchase"))
    found = set()
    for user, seen in users.items():
        runs = []
        for event in sorted(seen):
            if not runs or event[0] - runs[-1][-1][0] > timedelta(minutes=30):
                runs.append([])
            runs[-1].append(event)
        found |= {(user, r[0][0], r[-1][0], len({e[1] for e in r}), len({e[1] for e in r if e[2]})) for r in runs}
    return found


def test_events_in_any_order_give_the_same_sessions(spark, tmp_path):
    choose = random.Random(5)
    start = datetime(2026, 5, 1, 22)
    events = [(i, start + timedelta(seconds=choose.randrange(90_000)), choose.choice([1, 1, 1, 2, 3, None]),
               choose.choice(["view", "purchase", "Purchase", None])) for i in range(400)]
    events += [(1000, None, 1, "view"), (1001, start + timedelta(days=9), 2, "purchase")]
    source, kept, checkpoint = (str(tmp_path / name) for name in ("events", "kept", "checkpoint"))
    schema = "event_id long, ts timestamp_ntz, user_id long, event_type string"
    delivered = []
    for _ in range(3):  # the stream stops after each delivery and goes on later; some events come twice
        part = choose.sample(events, 250)
        delivered += part
        spark.createDataFrame(part, schema).repartition(2).write.mode("append").parquet(source)
        start_event_stream(spark, source, kept, checkpoint, max_files_per_trigger=1).awaitTermination()
        found = read_event_sessions(spark, kept).collect()
        assert {tuple(r) for r in found} == event_sessions_by_hand(delivered)
        assert len(found) == len(event_sessions_by_hand(delivered))


# --- intents -----------------------------------------------------------------------------------------------


def test_intents_are_recovered_despite_a_popular_product(spark):
    choose = random.Random(7)
    clicks = []
    for intent in range(8):
        for term in range(5):
            clicks += [(f"t{intent}-{term}", f"p{intent}-{choose.randrange(4)}") for _ in range(20)]
            clicks += [(f"t{intent}-{term}", "popular")] * 9
    found = intent_groups(spark.createDataFrame(clicks, "search string, sku string")).collect()
    assert all(r.intent[:2] == r.search[:2] for r in found)
    assert {(r.intent[:2], r.terms, r.clicks) for r in found} == {(f"t{i}", 5, 29) for i in range(8)}


# --- audit of stored days -------------------------------------------------------------------------------------


def test_audit_counts_rows_that_still_match(spark):
    rows = [r[:2] + ("20260510", *r[3:6], "web_sessions_20260510") for r in seven_sessions()]
    rows += [session("9", 1, "20260511", 5, [hit(1, "/")])]
    df = sessions_df(spark, rows)
    report = search_kpis(df, "20260510", HOST, "none", flat=False).select(F.lit("20260510").alias("run_date"), "*")
    same = [r.asDict(recursive=True) for r in report.collect()]
    changed = [dict(r) for r in same]
    changed[0]["user_revenue"] = 1.0
    changed[1]["results"] = {**changed[1]["results"], "search_data": changed[1]["results"]["search_data"][::-1]}
    stored = changed + [same[2]] + [{"run_date": d, "date": d, "user_revenue": None, "results": same[0]["results"]}
                                    for d in ("20260511", "20260401")]
    n = len(same)
    assert [tuple(r) for r in audit_days(df, report, HOST, "none").collect()] == [("20260510", n, n, n, False)]
    found = {r.run_date: tuple(r[1:]) for r in audit_days(df, spark.createDataFrame(stored, HISTORY), HOST, "none").collect()}
    assert found == {"20260510": (n + 1, n, n - 1, True), "20260511": (1, 1, 0, True)}


# --- attribution to searches ---------------------------------------------------------------------------------------


def chance_to_buy(walks, removed=None):
    """Chance that a walk of the fitted chain ends in a purchase if it is lost at ``removed``, by linear equations."""
    steps = defaultdict(Counter)
    for walk, revenue in walks:
        for a, b in zip(["start", *walk], [*walk, "bought" if (revenue or 0) > 0 else "lost"]):
            steps[a][b] += 1
    states = [s for s in steps if s != removed]
    matrix, ends = np.eye(len(states)), np.zeros(len(states))
    for i, a in enumerate(states):
        for b, n in steps[a].items():
            if b in states:
                matrix[i, states.index(b)] -= n / steps[a].total()
            elif b == "bought":
                ends[i] += n / steps[a].total()
    return np.linalg.solve(matrix, ends)[states.index("start")]


@pytest.mark.parametrize(("held", "chances"), [(1 << 20, 1 << 20), (1 << 20, 0), (0, 0)])
def test_attribution_is_what_removing_a_term_costs(spark, monkeypatch, held, chances):
    monkeypatch.setattr(attribution, "MOST_HELD_CHANCES", chances)
    choose = random.Random(11)
    walks = []
    for _ in range(60):
        steps = choose.choices(["a", "b", "c", "d", ""], weights=[5, 3, 2, 1, 1], k=choose.randint(1, 5))
        walks.append(([s for s, _ in itertools.groupby(steps)], choose.choice([None, 0.0, 12.5, 40.0, -3.0])))
    walks.append((["once"], None))
    found = path_attribution(spark.createDataFrame(walks, "walk array<string>, revenue double"), held).collect()
    whole = chance_to_buy(walks)
    want = {s: whole - chance_to_buy(walks, s) for s in {x for w, _ in walks for x in w}}
    assert {r.search: r.effect for r in found} == pytest.approx(want)
    assert {r.search: r.share for r in found} == pytest.approx({s: e / sum(want.values()) for s, e in want.items()})
    assert sum(r.revenue for r in found) == pytest.approx(sum(r for _, r in walks if r and r > 0))


def test_walks_need_only_the_searches_of_a_visit(spark):
    visits = sessions_df(spark, seven_sessions())
    searches = F.transform("hits", lambda h: F.struct(h["hitNumber"].alias("hitNumber"), h["eventInfo"].alias("eventInfo")))
    assert Counter(map(str, search_walks(visits.withColumn("hits", searches)).collect())) == Counter(
        map(str, search_walks(visits).collect()))


def test_attribution_without_a_purchase_and_walks_of_visits(spark):
    visits = sessions_df(spark, seven_sessions()[1:3] + [session("9", 1, "20260510", 5, [hit(1, "/")])])
    walks = search_walks(visits)
    assert {(tuple(r.walk), r.revenue) for r in walks.collect()} == {
        (("search-string",), None), (("search-string", "search-another-string"), None)}
    assert {tuple(r[1:]) for r in path_attribution(walks).collect()} == {(0.0, 0.0, 0.0)}
    assert path_attribution(walks.limit(0)).count() == 0
