"""Physical plans: pushed filters, pre-shuffle reduction, hash aggregates, top-k."""

import contextlib
import io

from skytrail import operators as ops
from skytrail.jobs import reports as report_jobs
from skytrail.jobs.tables import bronze


def plan(df):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_silver_pushes_filters_and_limits_before_shuffle(spark, data_dir):
    silver = ops.clean_observations(bronze(spark, f"{data_dir}/sf0.001"))
    text = plan(silver)
    assert "IsNotNull(latitude)" in text and "GreaterThan(altitude_m,0.0)" in text
    tree = text.split("\n\n")[0]
    # The tree lists operators top-down: the partial group limit sits below
    # (before) the only exchange, the final one above it.
    assert tree.count("Exchange") == 1
    below_exchange = tree[tree.index("Exchange"):]
    assert "WindowGroupLimit" in below_exchange
    assert "row_number(), 1, Partial" in text and "row_number(), 1, Final" in text


def test_audit_reads_only_needed_columns(spark, data_dir):
    text = plan(ops.discard_audit(bronze(spark, f"{data_dir}/sf0.001")))
    read_schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "callsign" not in read_schema and "country" not in read_schema


def test_top_k_never_sorts_globally(spark, data_dir):
    for df in [report_jobs.top_countries(spark, f"{data_dir}/sf0.001"),
               report_jobs.highest_observations(spark, f"{data_dir}/sf0.001"),
               ops.latest_bronze(bronze(spark, f"{data_dir}/sf0.001"))]:
        text = plan(df)
        assert "TakeOrderedAndProject" in text and "rangepartitioning" not in text


def test_dedup_warns_when_the_map_side_fold_is_off(spark, data_dir, caplog):
    import logging

    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    spark.conf.set(key, "-1")
    try:
        with caplog.at_level(logging.WARNING, logger="skytrail"):
            silver = ops.clean_observations(bronze(spark, f"{data_dir}/sf0.001"))
        assert "will not fold" in caplog.text
        assert "WindowGroupLimit" not in plan(silver)
    finally:
        spark.conf.unset(key)
    assert "WindowGroupLimit" in plan(ops.clean_observations(bronze(spark, f"{data_dir}/sf0.001")))
