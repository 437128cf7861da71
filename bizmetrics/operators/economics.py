"""Unit-economics scenarios: how profit moves when its drivers change."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizmetrics.functions.columns import ratio

#: One lever of a store's growth is moved by a tenth in each scenario.
GROWTH_SCENARIOS = {
    "base": {},
    "visitors": {"visitors": Decimal("1.1")},
    "conversion": {"conversion": Decimal("1.1")},
    "order_value": {"order_value": Decimal("1.1")},
    "order_cost": {"order_cost": Decimal("0.9")},
    "advertising": {"advertising": Decimal("0.9")},
}


def growth_scenarios(stores: DataFrame) -> DataFrame:
    """Unit economics of each row of ``stores`` under each growth scenario.

    ``stores`` has visitors, advertising, overheads, orders, revenue and cost, with money as
    decimals of four places, and any other columns, which are kept. Orders, revenue, cost and
    advertising grow with the number of visitors; overheads stay. Profits are exact.
    """
    exact = "decimal(38,5)"

    def scenario(name: str, levers: dict[str, Decimal]) -> Column:
        def x(lever: str) -> Column:
            return F.lit(levers.get(lever, Decimal("1.0")))

        revenue, cost = x("order_value") * F.col("revenue"), x("order_cost") * F.col("cost")
        spent = x("advertising") * F.col("advertising")
        margin = x("conversion") * (revenue - cost) - spent
        return F.struct(
            F.lit(name).alias("scenario"), ratio(x("conversion") * F.col("orders"), "visitors").alias("conversion"),
            ratio(revenue, "orders").alias("order_value"), ratio(cost, "orders").alias("order_cost"),
            ratio(spent, "visitors").alias("visitor_cost"), ratio(margin, "visitors").alias("visitor_profit"),
            (x("visitors") * margin - F.col("overheads")).cast(exact).alias("profit"))

    measures = ("visitors", "advertising", "overheads", "orders", "revenue", "cost")
    rows = F.array(*[scenario(name, levers) for name, levers in GROWTH_SCENARIOS.items()])
    return (stores.withColumn("_rows", rows).withColumn("_row", F.explode("_rows"))
            .select(*[c for c in stores.columns if c not in measures], "_row.*",
                    (F.col("_row.profit") - F.col("_rows")[0]["profit"]).cast(exact).alias("gain")))
