"""Properties that must hold whatever the layout of the data: repartitioning, duplicated
deliveries, plans without Python UDFs, selections that only ever remove rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodestone.operators.filters import filter_facets
from lodestone.plans import (
    capital_raises,
    market_data,
    shareholders,
)
from lodestone.sources.tables import scan_table


def test_results_do_not_depend_on_partitioning(spark, sf001):
    holders = scan_table(spark, sf001, "shareholders")
    base = shareholders.shareholder_top_entities(holders.dropDuplicates(["id"])).collect()
    for n in (1, 3, 17):
        shuffled = holders.repartition(n, F.rand(seed=n)).dropDuplicates(["id"])
        assert shareholders.shareholder_top_entities(shuffled).collect() == base
    snaps = scan_table(spark, sf001, "market_data")
    latest = sorted(market_data.latest_market_data_per_company(snaps).collect())
    assert sorted(market_data.latest_market_data_per_company(snaps.repartition(5, F.rand(seed=1))).collect()) == latest


def test_repeated_deliveries_do_not_change_sums(spark, sf001):
    from lodestone.sources.tables import distinct_rows

    holders = scan_table(spark, sf001, "shareholders")
    doubled = holders.unionByName(holders)
    assert (shareholders.shareholder_top_companies(distinct_rows(doubled, "shareholders")).collect()
            == shareholders.shareholder_top_companies(distinct_rows(holders, "shareholders")).collect())


def test_adding_a_facet_never_adds_rows(spark, sf001):
    raises = scan_table(spark, sf001, "capital_raises")
    one = filter_facets(raises, {"raise_type": ["Placement"]})
    two = filter_facets(raises, {"raise_type": ["Placement"], "amount": [(100000, 300000)]})
    assert two.join(one, "id", "left_anti").count() == 0
    assert two.count() <= one.count() <= raises.count()
