"""Test dashboard queries and sales search against the serving tables."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest

from tests.support import make_df, rows
from tillflow.cli import main
from tillflow.plans.dashboard import sale_keyword_trend, sale_search_by_relevance
from tillflow.plans.shop import Shop
from tillflow.reports.dashboard import Dashboard
from tillflow.reports.search import score_sale_relevance, search_page, search_shares
from tillflow.sources.serving import sale_table

DAY, EMPTY_DAY = "2019-03-04", "2020-01-02"


@pytest.fixture(scope="module")
def root(spark, rough_shop, tmp_path_factory) -> str:
    serving_dir = str(tmp_path_factory.mktemp("serving"))
    main(
        ["tables", "load", "--data-dir", rough_shop.folder, "--root", serving_dir],
        spark,
    )
    return serving_dir


def test_hourly_values_sum_to_daily_totals(spark, root):
    dashboard = Dashboard(spark, root)
    totals = dict(rows(dashboard.totals(DAY), "id", "value"))
    for metric in ("dau", "order_amount"):
        hourly_rows = rows(dashboard.hourly_comparison(metric, DAY), "today")
        assert sum(value for (value,) in hourly_rows) == totals[metric] != 0


def test_empty_day_has_zero_devices_and_null_order_amount(spark, root):
    dashboard = Dashboard(spark, root)
    totals = rows(dashboard.totals(EMPTY_DAY), "id", "value")
    assert totals == [("dau", 0), ("new_mid", 0), ("order_amount", None)]
    hourly_df = dashboard.hourly_comparison("order_amount", EMPTY_DAY)
    assert rows(hourly_df, "today", "yesterday") == [(Decimal(0), Decimal(0))] * 24
    shares_df = search_shares(sale_table(spark, root), EMPTY_DAY, "phone")
    assert rows(shares_df, "sales", "share") == [(0, None)] * 7


def test_queries_prune_date_partitions(spark, root):
    def get_scanned_dates(df):
        return {path.split("_date=")[1][:10] for path in df.inputFiles()}

    dashboard = Dashboard(spark, root)
    assert get_scanned_dates(dashboard.active_devices(DAY)) == {DAY}
    assert get_scanned_dates(dashboard.totals(DAY)) == {DAY}
    assert get_scanned_dates(dashboard.order_amount(DAY)) == {DAY}
    assert get_scanned_dates(dashboard.hourly_comparison("dau", DAY)) == {
        DAY,
        "2019-03-03",
    }


def test_invalid_requests_raise_value_error(spark, root, rough_shop):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        Dashboard(spark, root).totals("4 March")
    with pytest.raises(ValueError, match="unknown metric"):
        Dashboard(spark, root).hourly_comparison("new_mid", DAY)
    with pytest.raises(ValueError, match="offset"):
        search_page(
            sale_table(spark, root), Shop(spark, rough_shop.folder).skus(), DAY, "", -1
        )


def test_empty_keyword_pagination_returns_all_sales_for_date(spark, root, rough_shop):
    table = sale_table(spark, root)
    skus_df = Shop(spark, rough_shop.folder).skus()
    ids = rows(table.read([DAY]), "order_detail_id")
    pages = [
        search_page(table, skus_df, DAY, "?", offset, 50)
        for offset in range(0, len(ids) + 50, 50)
    ]
    actual = [row for page in pages for row in rows(page, "order_detail_id", "total")]
    assert actual == [(line_id, len(ids)) for (line_id,) in ids]


def test_empty_keyword_trend_counts_all_sales(spark, root, rough_shop):
    daily_counts_df = sale_table(spark, root).read().groupBy("dt").count()
    assert rows(sale_keyword_trend(spark, rough_shop.folder, "?")) == rows(
        daily_counts_df
    )


def scores(spark, sku_names: list[str | None], keyword: str) -> dict[str, float]:
    sales_df = make_df(spark, "sku_name string", [(name,) for name in sku_names])
    return dict(rows(score_sale_relevance(sales_df, keyword), "sku_name", "score"))


def test_relevance_score_matches_bm25(spark):
    actual = scores(
        spark, ["red phone phone", "red lamp", "red lamp", "tea", None], "Phone"
    )
    idf = math.log(1 + (4 - 1 + 0.5) / (1 + 0.5))
    tf_weight = 2 * 2.2 / (2 + 1.2 * (0.25 + 0.75 * 3 / 2))
    assert actual == {"red phone phone": pytest.approx(idf * tf_weight, abs=1e-6)}


def test_more_complete_matches_rank_higher_in_latin_and_chinese_text(spark):
    sku_names = [
        "smart phone",
        "desk phone",
        "desk headphone",
        "黑色手机",
        "红色手机",
        "desk lamp",
        "",
    ]
    latin = scores(spark, sku_names, "phone smart")
    chinese = scores(spark, sku_names, "黑色")
    assert sorted(latin, key=latin.get, reverse=True) == sku_names[:3]
    assert sorted(chinese, key=chinese.get, reverse=True) == sku_names[3:5]
    assert scores(spark, sku_names, "?!") == {}


def test_chinese_and_latin_words_have_equal_weight(spark):
    actual = scores(spark, ["黑色 tent", "a red smart phone", "a b c d"], "黑色 phone")
    assert actual["黑色 tent"] == pytest.approx(actual["a red smart phone"], abs=1e-6)


def test_top_results_match_all_query_terms(spark, sample_shop):
    top_results_df = sale_search_by_relevance(
        spark, sample_shop.folder, "phone SMART", size=5
    )
    ranks, terms = zip(*rows(top_results_df, "place", "matched_terms"))
    assert (ranks, terms) == ((1, 2, 3, 4, 5), (["phone", "smart"],) * 5)
