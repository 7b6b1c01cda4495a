"""Star views keep every fact row, and each dimension can be queried by name."""

from __future__ import annotations

import pytest

from ledgerlake.plans import facts, filings, stars, warehouse


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_no_fact_row_is_lost_or_doubled(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts = {r.asset_class: r["count"] for r in stars.instrument_star_view(spark, data_dir).groupBy("asset_class").count().collect()}
    assert counts == {"crypto": facts.crypto_prices(spark, data_dir).count(), "bond": facts.bond_prices(spark, data_dir).count(),
                      "economic": facts.economic_facts(spark, data_dir).count(), "commodity": facts.commodity_prices(spark, data_dir).count()}
    assert stars.filing_star_view(spark, data_dir).count() == filings.loaded_filings(spark, data_dir).count()


def test_dimensions_by_name(spark, sf_tiny):
    names = ("dim_company", "dim_date", "dim_exchange", "dim_crypto_asset", "dim_bond", "dim_economic_indicator", "dim_commodity", "dim_filing_type")
    sql = " union all ".join(f"select '{n}' as name, count(*) as n from {n}" for n in names)
    assert {r.name for r in warehouse.adhoc_sql(spark, sf_tiny, sql).collect() if r.n} == set(names)
