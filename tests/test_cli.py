"""Test the command-line interface."""

from __future__ import annotations

from pathlib import Path

from tests.support import assert_same_rows, rows
from tillflow.cli import build_parser, main
from tillflow.operators.alerts import CouponRule
from tillflow.plans.catalog import PLANS
from tillflow.plans.expected import load_expected_sql
from tillflow.plans.shop import Shop
from tillflow.sources.topics import KafkaTopics

DAY = "2019-03-04"


def test_cli_runs_streaming_application_and_queries_dashboard(
    spark, rough_shop, tmp_path
):
    shop = Shop(spark, rough_shop.folder)
    root = str(tmp_path / "root")
    requests_dir, changes_dir, totals_dir, shares_dir = (
        str(tmp_path / f"folder-{n}") for n in range(4)
    )
    shop.requests().write.parquet(requests_dir)
    shop.change_entries().write.parquet(changes_dir)

    input_args = ["--requests", requests_dir, "--changes", changes_dir]
    main(
        ["stream", "application", *input_args, "--root", root, "--buyers", "--once"],
        spark,
    )
    main(
        ["dashboard", "totals", "--root", root, "--day", DAY, "--save", totals_dir],
        spark,
    )

    expected = rough_shop.rows(f"""
        -- uses: request_logs
        SELECT count(DISTINCT mid) FROM request_logs
        WHERE topic = 'startup' AND log_date = '{DAY}'""")
    assert (
        rows(spark.read.parquet(totals_dir).filter("id = 'dau'"), "value") == expected
    )

    main(
        [
            "dashboard",
            "shares",
            "--root",
            root,
            "--day",
            DAY,
            "--live",
            "--save",
            shares_dir,
        ],
        spark,
    )
    assert sum(sales for (sales,) in rows(spark.read.parquet(shares_dir), "sales")) > 0


def test_parses_job_source_and_rule_options():
    command = "stream coupon_alerts --source kafka://broker:9092 --rule 300,5,4"
    options = build_parser().parse_args(
        f"{command} --output out --checkpoint saved".split()
    )
    assert options.source == KafkaTopics("broker:9092")
    assert (options.rule, options.interval) == (CouponRule(300, 5, 4), "5 seconds")


def test_parses_application_broker_address_topics_and_options():
    broker_url = (
        "kafka://broker:9092?topic.startup=app.starts&kafka.security.protocol=SSL"
    )
    command = (
        f"stream application --requests a --changes b --root c --topics {broker_url}"
    )
    options = build_parser().parse_args(
        f"{command} --from-newest --batch-limit 9".split()
    )
    topic_names = {"startup": "app.starts"}
    kafka_options = {"kafka.security.protocol": "SSL"}
    assert options.topics == KafkaTopics("broker:9092", topic_names, kafka_options)
    assert (options.from_newest, options.batch_limit) == (True, 9)


def test_plan_accepts_parameters_as_cli_options(spark, rough_shop, tmp_path):
    out_dir = str(tmp_path / "best")
    options = ["--data-dir", rough_shop.folder, "--places", "1", "--save", out_dir]
    main(["plan", "top_skus_by_province", *options], spark)

    top_ten = rough_shop.rows(load_expected_sql("top_skus_by_province"))
    assert_same_rows(
        rows(spark.read.parquet(out_dir)), [row for row in top_ten if row[1] == 1]
    )


def test_every_plan_is_documented():
    plan_docs = (Path(__file__).parents[1] / "docs" / "plans.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in PLANS if f"`{name}`" not in plan_docs] == []
