"""The dated report table and the daily jobs, on small tables built here."""

import os
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from searchlens.plans import daily
from searchlens.plans.report import search_kpis
from searchlens.sinks import DayExistsError, ReportTable
from tests.samples import hit, session, sessions_df


def _sessions(spark):
    # Made-up visits on two shard days; the second day has a search and a sale.
    rows = [
        session("1", 1, "20260510", 10, [hit(1, "/", "bolsa"), hit(2, "/busca?q=bolsa", products=[("B-1", True, 0, 0.0)])],
                shard="web_sessions_20260510"),
        session("2", 1, "20260511", 20, [hit(1, "/", "mala"), hit(2, "/busca?q=mala", products=[("M1", True, 0, 0.0)]),
                                         hit(3, "/checkout", products=[("M1-P", False, 1, 20e6)], action="6")],
                shard="web_sessions_20260511"),
    ]
    return sessions_df(spark, rows)


def _report(spark, day):
    return search_kpis(_sessions(spark), day, r"shop\.example", "office", flat=False)


def test_write_refuses_existing_day_and_leaves_table(spark, tmp_path):
    t = ReportTable.create(spark, str(tmp_path / "r"))
    t.write_day("20260511", _report(spark, "20260511"))
    before = sorted(map(tuple, t.flat().collect()))
    with pytest.raises(DayExistsError):
        t.write_day("20260511", _report(spark, "20260511"))
    assert sorted(map(tuple, t.flat().collect())) == before
    assert t.read().schema["results"].dataType.names[0] == "search_data"


def test_empty_report_writes_nothing(spark, tmp_path):
    t = ReportTable.create(spark, str(tmp_path / "r"))
    t.write_day("20260401", _report(spark, "20260401"))
    assert t.read().count() == 0 and t.days() == []


def test_drop_day_is_exact_and_missing_day_is_noop(spark, tmp_path):
    t = ReportTable.create(spark, str(tmp_path / "r"))
    t.write_day("20260510", _report(spark, "20260510"))
    t.write_day("20260511", _report(spark, "20260511"))
    assert t.drop_day("20260401") is False
    assert t.drop_day("20260510") is True
    assert t.days() == ["20260511"]
    reopened = ReportTable(spark, str(tmp_path / "r"))
    assert reopened.days() == ["20260511"]


def test_replace_day_with_empty_result_empties_it(spark, tmp_path):
    t = ReportTable.create(spark, str(tmp_path / "r"))
    t.write_day("20260510", _report(spark, "20260510"))
    t.write_day("20260511", _report(spark, "20260511"))
    t.replace_day("20260510", _report(spark, "20260401"))
    assert t.days() == ["20260511"]
    t.replace_day("20260511", _report(spark, "20260511"))
    assert t.read().count() == 1


def test_sweep_removes_every_older_day(spark, tmp_path):
    t = ReportTable.create(spark, str(tmp_path / "r"))
    t.write_day("20260510", _report(spark, "20260510"))
    t.write_day("20260511", _report(spark, "20260511"))
    assert t.sweep("20260510") == ["20260510"]
    assert t.days() == ["20260511"]


def test_refresh_validates_before_any_change(spark, tmp_path):
    t = ReportTable.create(spark, str(tmp_path / "r"))
    t.write_day("20260510", _report(spark, "20260510"))
    for bad in ["2026-05-11", "20260230", " 20260511"]:
        with pytest.raises(ValueError):
            daily.refresh_daily(spark, _sessions(spark), t, today="20260512", run_date=bad,
                                hostname=r"shop\.example", network="office", retention=1)
    assert t.days() == ["20260510"]


def test_refresh_writes_then_expires(spark, tmp_path):
    t = ReportTable.create(spark, str(tmp_path / "r"))
    t.write_day("20260510", _report(spark, "20260510"))
    res = daily.refresh_daily(spark, _sessions(spark), t, today="20260512",
                              hostname=r"shop\.example", network="office", retention=1)
    assert (res.run_date, res.expired) == ("20260511", "20260510")
    assert t.days() == ["20260511"]
    with pytest.raises(DayExistsError):
        daily.refresh_daily(spark, _sessions(spark), t, today="20260512",
                            hostname=r"shop\.example", network="office", retention=1)


def test_refresh_of_the_cutoff_day_removes_its_own_rows(spark, tmp_path):
    t = ReportTable.create(spark, str(tmp_path / "r"))
    daily.refresh_daily(spark, _sessions(spark), t, today="20260513", run_date="20260511",
                        hostname=r"shop\.example", network="office", retention=1)
    assert t.days() == []


def test_backfill_skips_present_days_and_resumes(spark, tmp_path):
    t = ReportTable.create(spark, str(tmp_path / "r"))
    t.write_day("20260510", _report(spark, "20260510"))
    done = daily.backfill_days(_sessions(spark), t, "20260509", "20260511", hostname=r"shop\.example", network="office")
    assert done == ["20260509", "20260511"]
    again = daily.backfill_days(_sessions(spark), t, "20260509", "20260511", hostname=r"shop\.example", network="office")
    assert again == ["20260509"]
    assert t.days() == ["20260510", "20260511"]


def _replay_by_hand(requests, jobs, history_days, counts):
    """The trigger-log rules written out plainly, one request at a time."""
    import re

    def valid(p):
        m = re.match(r"([0-9]{4})(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])", p)
        if not m or m.end() != len(p):
            return False
        try:
            return date(int(m.group(1)), int(m.group(2)), int(m.group(3).strip())).year >= 1
        except ValueError:
            return False

    held = {j: (set(history_days) if j == "update_dashboard_tables" else set()) for j in jobs}
    out = {}
    for r in sorted(requests, key=lambda r: (r.requested_at, r.request_id)):
        if r.job_name not in jobs:
            out[r.request_id] = (None, "unknown_job", None, None)
            continue
        p = r.date_param
        if p not in (None, "") and not valid(p):
            out[r.request_id] = (None, "invalid_date", None, None)
            continue
        day = r.requested_at.date() if r.requested_at.tzinfo is None else r.requested_at.astimezone().date()
        run = p if p is not None else (day - timedelta(days=1)).strftime("%Y%m%d")
        if run in held[r.job_name]:
            out[r.request_id] = (run, "exists", None, None)
            continue
        held[r.job_name].add(run)
        total = jobs[r.job_name]
        expired = None if total is None else (day - timedelta(days=1 + total)).strftime("%Y%m%d")
        if expired is not None:
            held[r.job_name].discard(expired)
        out[r.request_id] = (run, "ran", counts.get((r.job_name, run), 0), expired)
    return out
