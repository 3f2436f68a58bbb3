"""What each item earned at the price valid when it was sold: one user-written reducer over sales and prices."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import jobs
from keyflow.plans import common
from keyflow.sources.tables import read_table

REVENUE_AT_SALE_PRICE_SQL = "WITH " + common.EVENTS_ONCE_SQL + """,
sales AS (
    SELECT event_id, item_id, ts, coalesce(qty, 0) AS qty FROM events_once WHERE item_id IS NOT NULL
      AND lower(trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) = 'purchase'),
prices AS (
    SELECT item_id, changed_at AS at, change_id, CASE WHEN op <> 'delete' THEN price END AS price FROM catalog_changes
    UNION ALL SELECT item_id, TIMESTAMP '0001-01-01', -1, price FROM catalog),
valid AS (
    SELECT s.event_id, arg_max(struct_pack(price := p.price), (p.at, p.change_id)) AS found
    FROM sales s JOIN prices p ON s.item_id = p.item_id AND p.at <= s.ts GROUP BY 1),
items AS (SELECT item_id FROM sales UNION SELECT item_id FROM prices)
SELECT i.item_id, count(s.event_id) AS sales, CAST(coalesce(sum(s.qty), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(s.qty * v.found.price), 0) AS DECIMAL(38, 2)) AS revenue,
       count(*) FILTER (WHERE s.event_id IS NOT NULL AND v.found.price IS NULL) AS unpriced
FROM items i LEFT JOIN sales s ON i.item_id = s.item_id LEFT JOIN valid v ON s.event_id = v.event_id GROUP BY 1"""

# Prices of the catalog hold before all changes.
ALWAYS = "0001-01-01 00:00:00"
FIELDS = "item_id long, day date, at timestamp_ntz, step long, sales long, units long, cents long, unpriced long, open_sales long, open_units long, priced boolean, price long"


class RevenueReducer:
    """User reducer over one item's prices and sales in order.

    Sales before the first price of a stretch are kept open, so that stretches can
    be reduced apart and merged in order.  A price of null means: not for sale.
    """

    def __init__(self):
        self.sales = self.units = self.cents = self.unpriced = self.open_sales = self.open_units = 0
        self.priced, self.price, self.first = False, None, None

    def add(self, records: pa.RecordBatch) -> None:
        for row in records.to_pylist():
            self.first = self.first or row
            for name in ("sales", "units", "cents", "unpriced"):
                setattr(self, name, getattr(self, name) + row[name])
            if not self.priced:
                self.open_sales += row["open_sales"]
                self.open_units += row["open_units"]
            elif self.price is None:
                self.unpriced += row["open_sales"]
            else:
                self.cents += row["open_units"] * self.price
            if row["priced"]:
                self.priced, self.price = True, row["price"]

    def finish(self) -> Iterable[tuple]:
        head = self.first["item_id"], self.first["day"], self.first["at"], self.first["step"]
        yield *head, self.sales, self.units, self.cents, self.unpriced, self.open_sales, self.open_units, self.priced, self.price


def _records(df: DataFrame, at: Column, step: Column, sales: Column | int = 0, units: Column | int = 0, price: Column | None = None) -> DataFrame:
    number = {"sales": sales, "units": units, "cents": 0, "unpriced": 0, "open_sales": sales, "open_units": units}
    cents = F.lit(None) if price is None else price * 100
    return df.select(
        "item_id", F.to_date(at).alias("day"), at.alias("at"), step.cast("long").alias("step"),
        *((F.lit(v) if isinstance(v, int) else v).cast("long").alias(c) for c, v in number.items()),
        F.lit(price is not None).alias("priced"), cents.cast("long").alias("price"),
    )


def revenue_by_item(sales: DataFrame, catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Sales, units, revenue and unpriced sales of each item that any input knows.

    ``sales`` has item_id, ts and qty; ``catalog`` the prices before all ``changes``.
    All records of an item go to one reducer, prices before sales of the same time;
    an input may lack the item.  Items with very many records are reduced by day first.
    """
    changed = F.when(F.col("op") != "delete", F.col("price"))
    last = F.lit(2**63 - 1)
    inputs = _records(catalog, F.lit(ALWAYS).cast("timestamp_ntz"), F.lit(-1), price=F.col("price"))
    inputs = inputs.unionByName(_records(changes, F.col("changed_at"), F.col("change_id"), price=changed))
    inputs = inputs.unionByName(_records(sales, F.col("ts"), last, sales=1, units=F.coalesce("qty", F.lit(0))))
    found = jobs.reduce_in_parts(inputs.to(jobs.schema_of(FIELDS)), ["item_id"], "day", ["at", "step"], RevenueReducer)
    revenue = (F.col("cents").cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(38,2)")
    return found.select("item_id", "sales", "units", revenue.alias("revenue"), (F.col("unpriced") + F.col("open_sales")).alias("unpriced"))


def revenue_at_sale_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of each item, every sale at the price that was valid then."""
    events = common.events_once_normalised(spark, data_dir, ["item_id", "action", "qty", "ts"])
    sales = events.where(F.col("item_id").isNotNull() & (F.col("action") == "purchase"))
    return revenue_by_item(sales, read_table(spark, data_dir, "catalog"), read_table(spark, data_dir, "catalog_changes"))
