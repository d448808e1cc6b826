"""The hourly feed and the marginal price, on small tables with worked-out answers."""

from conftest import data_dir
from gridframe.operators.feed import hourly_model_inputs
from gridframe.operators.supply import supply_stack_price
from gridframe.plans import demand, supply


def test_feed_fills_gaps_on_the_line_and_holds_the_ends(spark):
    load = spark.createDataFrame(
        [(1, 1, 1, None), (1, 1, 2, 10.0), (1, 1, 2, 8.0), (1, 1, 4, None), (1, 1, 6, 30.0), (1, 2, 7, None)],
        "package_id bigint, region bigint, hour bigint, Load double",
    )
    # Hour 5 has a price but no load anywhere: it shapes the line and gives no row.
    prices = spark.createDataFrame(
        [(1, 1, 2030, 1, 5.0), (1, 1, 2030, 5, 9.0), (1, 2, 2031, 1, None)],
        "package_id bigint, region bigint, year bigint, hour bigint, price_wt double",
    )
    scalars = spark.createDataFrame([(1, 2030, 2.0)], "package_id bigint, year bigint, scalar double")
    rows = sorted(tuple(r)[1:] for r in hourly_model_inputs(load, prices, scalars).where("region = 1").collect())
    assert rows == [
        (1, 2030, 1, 20.0, True, 5.0, False),
        (1, 2030, 2, 20.0, False, 6.0, True),
        (1, 2030, 4, 40.0, True, 8.0, True),
        (1, 2030, 6, 60.0, False, 9.0, True),
        (1, 2030, 7, 60.0, True, 9.0, True),
    ]
    empty = hourly_model_inputs(load, prices, scalars).where("region = 2").collect()
    assert [tuple(r)[4:] for r in empty] == [(None, True, None, True)] * 5


def test_marginal_step_covers_the_net_load(spark):
    curve = spark.createDataFrame(
        [(1, 1, tech, 1, 2030, mw) for tech, mw in [(1, 10.0), (2, 5.0), (3, 100.0)]],
        "package_id bigint, region bigint, tech bigint, step bigint, year bigint, SupplyCurve double",
    )
    price = spark.createDataFrame(
        [(1, 1, 1, tech, 1, 2030, usd) for tech, usd in [(1, 20.0), (2, 30.0), (3, 0.0)]],
        "package_id bigint, region bigint, season bigint, tech bigint, step bigint, year bigint, SupplyPrice double",
    )
    subsets = spark.createDataFrame([(1, None), (2, " "), (3, "x")], "tech bigint, T_vre string")
    net = spark.createDataFrame(
        [(1, 1, 2030, hour, mw) for hour, mw in [(1, -3.0), (2, 10.0), (3, 10.5), (2190, 17.0), (2191, 4.0)]],
        "package_id bigint, region bigint, year bigint, hour bigint, net_mw double",
    )
    found = {r.hour: tuple(r)[5:] for r in supply_stack_price(net, curve, price, subsets).collect()}
    assert found == {
        1: (None, None, None, 0.0),
        2: (1, 1, 20.0, 0.0),
        3: (2, 1, 30.0, 0.0),
        2190: (None, None, None, 2.0),
        2191: (None, None, None, 4.0),
    }


def test_stored_tables_give_one_row_per_hour(spark):
    root = str(data_dir() / "odd")
    assert supply.supply_stack_price(spark, root).count() == supply.net_load(spark, root).count()
    feed = demand.hourly_model_inputs(spark, root)
    assert feed.count() == feed.select("package_id", "region", "year", "hour").distinct().count() > 0
