"""The streams give the batch results however rows are batched or restarted."""

import pytest

from searchlens.plans import daily, views
from searchlens.plans.report import search_kpis
from searchlens.schema import report_sessions_schema
from searchlens.streaming import finalize_search_kpis, start_search_kpis_stream, start_session_search_stats_stream
from searchlens.streaming.events import stream_event_sessions
from searchlens.streaming.stream import write_partials
from tests.compare import spark_rows
from tests.samples import seven_sessions, sessions_df

HOST, NET = r"shop\.example", "office"


def _write_parts(spark, rows, folder, parts):
    for i, chunk in enumerate(parts):
        sessions_df(spark, [rows[j] for j in chunk]).coalesce(1).write.mode("append").parquet(str(folder))


def _rows_with_shards():
    rows = seven_sessions()
    rows.append(rows[3])  # a repeated session row counts twice
    return rows


def test_session_stats_stream_equals_batch_across_restart(spark, tmp_path):
    rows = _rows_with_shards()
    src, sink, ckpt = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "ckpt")
    _write_parts(spark, rows, src, [[0, 1, 2], [3, 4]])
    start_session_search_stats_stream(spark, str(src), sink, ckpt, max_files_per_trigger=1).awaitTermination()
    _write_parts(spark, rows, src, [[5, 6, 7]])
    start_session_search_stats_stream(spark, str(src), sink, ckpt, max_files_per_trigger=1).awaitTermination()
    got = spark_rows(spark.read.parquet(sink))
    want = spark_rows(views.session_search_stats(sessions_df(spark, rows)))
    assert got == want


def _batch_report(spark, rows):
    df = sessions_df(spark, rows)
    out = []
    for day in ["20171220", "20171221"]:
        out.append(search_kpis(df, day, HOST, NET).selectExpr(f"'{day}' AS run_date", "*"))
    return out[0].unionByName(out[1])


def test_report_stream_equals_batch_across_restart(spark, tmp_path):
    rows = _rows_with_shards()
    src, parts, ckpt = tmp_path / "in", str(tmp_path / "partials"), str(tmp_path / "ckpt")
    _write_parts(spark, rows, src, [[6, 0], [1, 4]])
    start_search_kpis_stream(spark, str(src), parts, ckpt, hostname=HOST, network=NET,
                             max_files_per_trigger=1).awaitTermination()
    _write_parts(spark, rows, src, [[2, 3, 5, 7]])
    start_search_kpis_stream(spark, str(src), parts, ckpt, hostname=HOST, network=NET,
                             max_files_per_trigger=1).awaitTermination()
    assert spark_rows(finalize_search_kpis(spark, parts)) == spark_rows(_batch_report(spark, rows))


def test_replayed_batch_is_not_counted_twice(spark, tmp_path):
    rows = _rows_with_shards()
    parts = str(tmp_path / "partials")
    first, second = sessions_df(spark, rows[:4]), sessions_df(spark, rows[4:])
    write_partials(first, 0, parts, hostname=HOST, network=NET)
    write_partials(second, 1, parts, hostname=HOST, network=NET)
    write_partials(second, 1, parts, hostname=HOST, network=NET)
    assert spark_rows(finalize_search_kpis(spark, parts)) == spark_rows(_batch_report(spark, rows))


@pytest.mark.parametrize("layout", ["file", "files", "days"])
def test_streams_read_a_table_in_any_layout(spark, tmp_path, layout):
    rows = _rows_with_shards()
    table, events = sessions_df(spark, rows), spark.sql(
        "SELECT id AS event_id, TIMESTAMP_NTZ '2026-05-01 10:00:00' AS ts, id % 3 AS user_id, 'view' AS event_type FROM range(9)"
    )
    for name, df in (("web_sessions", table), ("events", events)):
        path = tmp_path / f"{name}.parquet"
        if layout == "days" and name == "web_sessions":
            df.write.partitionBy("shard_name").parquet(str(path))
        elif layout == "file":
            df.coalesce(1).write.parquet(str(tmp_path / "parts" / name))
            next((tmp_path / "parts" / name).glob("part-*")).rename(path)
        else:
            df.repartition(3).write.parquet(str(path))
    stats = daily.stream_session_search_stats_query(spark, str(tmp_path))
    assert spark_rows(stats) == spark_rows(views.session_search_stats(table))
    report = daily.stream_search_kpis_query(spark, str(tmp_path), HOST, NET)
    assert spark_rows(report) == spark_rows(_batch_report(spark, rows))
    assert sorted(r.events for r in stream_event_sessions(spark, str(tmp_path)).collect()) == [3, 3, 3]


def test_stream_reads_the_narrow_schema():
    names = report_sessions_schema()["hits"].dataType.elementType["eventInfo"].dataType.names
    assert names == ["eventCategory", "eventLabel"]
