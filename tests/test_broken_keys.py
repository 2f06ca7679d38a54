"""Tests for item-level queries on sources with duplicate, null or unmatched join keys."""

from collections import Counter

import pytest

from parcelscope.jobs.reports import attrition_report
from parcelscope.operators.staging import (
    BROADCAST_LIMIT_SETTING,
    DEFAULT_BROADCAST_LIMIT,
)
from parcelscope.queries import build_catalog
from parcelscope.sources.folder import TableFolder
from tests.shop import MarketplaceBuilder
from tests.support import assert_matches_sql, settings


@pytest.mark.parametrize("broadcast_limit", [DEFAULT_BROADCAST_LIMIT, -1])
def test_supply_gaps_handles_shared_locations_and_distance_ties(
    spark, tmp_path, broadcast_limit
):
    shop = MarketplaceBuilder()
    # 'twin' has the same coordinates as 'home' under a different zip prefix.
    # Sellers 'east' and 'depot' are equidistant from both.
    shop.add("geolocation", "00003", 0.0, 5.0, None, None)
    shop.add("geolocation", "00004", 0.0, 10.0, None, None)
    shop.add("sellers", "east", "00004", None, None)
    shop.add("sellers", "unplaced", None, None, None)
    shop.add("customers", "twin", "bo", "00003", None, "EA")
    shop.add("customers", "border", "cy", "00002", None, "WE")
    shop.add("customers", "stateless", "di", "00002", None, None)
    shop.add("customers", "zipless", "ed", None, None, "EA")
    for customer in ("home", "twin", "border", "stateless", "zipless", None):
        shop.order(f"to {customer}", customer=customer)
    shop.item("to stateless", 5, seller="east")
    shop.item("to home", 5, seller="unplaced")
    shop.item("to home", 5, seller=None, product=None)
    shop.rows["order_items"] *= 2
    shop.rows["customers"] *= 2
    source = shop.write(tmp_path)
    with settings(spark, {BROADCAST_LIMIT_SETTING: str(broadcast_limit)}):
        gaps_df = build_catalog()["supply_gaps"](spark, source)
        assert_matches_sql(gaps_df, source, "supply_gaps")
    assert {row.customer_state: row.item_cnt for row in gaps_df.collect()} == {
        "EA": 8,
        "WE": 4,
    }


def test_attrition_assigns_first_matching_drop_reason(spark, tmp_path):
    shop = MarketplaceBuilder()
    shop.add("products", "plain", None, None)
    shop.add("products", "lamp", "lampa", None)
    shop.add("category_translation", "lampa", None)
    shop.order("twice")
    shop.order("twice", prices=())
    shop.order("blank", status=None, purchase=None)
    shop.order("undated", purchase=None, arrival=None)
    shop.order("untimed", approval=None, arrival="2017-03-03")
    shop.order("reversed", arrival="2017-03-03")
    shop.order("stranger", prices=(), customer=None, status="canceled")
    for product in (None, "plain", "lamp", "rug"):
        shop.item("stranger", 10, seller=None, product=product)
    shop.item("blank", 10, freight=2, seller=None)
    shop.rows["order_items"] += [(None,) * 7] * 2
    target = TableFolder(spark, str(tmp_path / "report"))
    summary_df = attrition_report(spark, shop.write(tmp_path), target.root)
    dropped_df = target.read("dropped_items")
    assert dropped_df.dtypes[2:] == [
        ("item_value", "decimal(22,2)"),
        ("reason", "string"),
    ]
    assert Counter(map(tuple, dropped_df.collect())) == {
        (None, None, None, "no_order"): 2,
        ("stranger", 1, 10, "no_product"): 1,
        ("stranger", 2, 10, "no_category"): 1,
        ("stranger", 3, 10, "no_translation"): 1,
        ("stranger", 4, 10, "no_customer"): 1,
        ("blank", 2, 12, "no_seller"): 1,
        ("blank", 1, 10, "not_delivered"): 1,
        ("undated", 1, 10, "outside_window"): 1,
        ("untimed", 1, 10, "missing_time"): 1,
        ("reversed", 1, 10, "reversed_time"): 1,
    }
    assert {("kept", 2, 1, 20), ("no_order", 2, 0, None)} <= set(
        map(tuple, summary_df.collect())
    )


def test_item_wide_keeps_all_category_translations(spark, tmp_path):
    shop = MarketplaceBuilder()
    for names in [
        ("tapete", "rugs"),
        ("tapete", "mats"),
        ("vaso", None),
        ("", ""),
        (None, "lost"),
    ]:
        shop.add("category_translation", *names)
    shop.add("category_translation", "Tapête", "rugs")
    shop.order("a", scores=[1, 4])
    for i, category in enumerate(["vaso", "", "Tapête", "novo", None]):
        shop.add("products", f"p{i}", category, None)
        shop.item("a", 10, product=f"p{i}")
    shop.item("a", 10, product=None)
    source = shop.write(tmp_path)
    wide_df = build_catalog()["item_wide"](spark, source)
    assert_matches_sql(wide_df, source, "item_wide")
    names = wide_df.select(
        "product_category_name", "product_category_name_english"
    ).collect()
    assert Counter(map(tuple, names)) == {
        ("tapete", "rugs"): 2,
        ("tapete", "mats"): 1,
        ("Tapête", "rugs"): 1,
        ("vaso", None): 1,
        ("", ""): 1,
    }
