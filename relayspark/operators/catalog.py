"""Catalogue refresh: copy item prices and stock onto products and promotions.

* Products of type '3' with status '1' take the item master's price and the
  stock of **one** warehouse row of the item (the lowest warehouse, ties by
  larger stock) -- not the sum over warehouses.  Missing price or stock
  becomes 0.  Products without an item are left alone and reported.
* Promotions with status '1' and a non-blank code take the stock of the
  same first warehouse row; without a stock row they keep their old value.
* Every refreshed row is stamped with the run's date, time and actor, even
  when no value changed.  One ``as_of`` serves the whole run.

Catalogue codes are trimmed of Unicode white space; item numbers lose
trailing spaces only.  Each lookup side is reduced to one row per key before
the join, so the joins never multiply catalogue rows and are shuffled (or
broadcast by adaptive execution) on a unique key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayspark import schemas
from relayspark.functions.keys import rtrim_spaces, trim_unicode
from relayspark.functions.numerics import default_zero

DEFAULT_ACTOR = "refresh"


def parse_as_of(as_of) -> _dt.datetime:
    if isinstance(as_of, _dt.datetime):
        return as_of
    return _dt.datetime.strptime(str(as_of), "%Y-%m-%d %H:%M:%S")


def product_eligible() -> Column:
    return F.coalesce((F.col("type") == "3") & (F.col("status") == "1"), F.lit(False))


def promotion_eligible() -> Column:
    key = trim_unicode(F.col("code"))
    return F.coalesce((F.col("status") == "1") & key.isNotNull() & (key != ""), F.lit(False))


def promotion_active() -> Column:
    return F.coalesce(F.col("status") == "1", F.lit(False))


def eligible_rows(product: DataFrame, promotion: DataFrame) -> DataFrame:
    """Every catalogue row flagged: kind, code as read, eligible."""
    p = product.select(F.lit("product").alias("kind"), "code", product_eligible().alias("eligible"))
    q = promotion.select(F.lit("promotion").alias("kind"), "code", promotion_active().alias("eligible"))
    return p.unionByName(q)


def first_stock_row(stock: DataFrame) -> DataFrame:
    """One stock row per item key: the lowest warehouse, ties by larger stock.

    ``min`` over a struct is a partial aggregate, so an item with many rows
    is combined map-side; nulls in ``on_hand`` sort last via the negated
    sort field.
    """
    keyed = stock.withColumn("item_key", rtrim_spaces(F.col("item_no"))).filter(
        F.col("item_key").isNotNull() & (F.col("item_key") != "")
    )
    pick = F.min(F.struct(
        F.col("warehouse").alias("w"),
        F.col("on_hand").isNull().alias("n"),
        (-F.col("on_hand")).alias("neg"),
        F.col("on_hand").alias("on_hand"),
    ))
    return keyed.groupBy("item_key").agg(pick.alias("_p")).select(
        "item_key", F.col("_p.w").alias("warehouse"), F.col("_p.on_hand").alias("on_hand")
    )


def item_price_stock(item: DataFrame, stock: DataFrame) -> DataFrame:
    """Each item with its price and first-row stock; missing values as 0."""
    first = first_stock_row(stock).select("item_key", F.col("on_hand").alias("_stock"),
                                          F.lit(True).alias("_has"))
    items = item.withColumn("item_key", rtrim_spaces(F.col("item_no")))
    return items.join(first, "item_key", "left").select(
        "item_key",
        default_zero(F.col("price")).alias("price"),
        default_zero(F.col("_stock")).alias("on_hand"),
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_stock"),
    )


def _item_lookup(item: DataFrame, stock: DataFrame) -> DataFrame:
    """One row per item key (item numbers are unique; repeats collapse)."""
    return item_price_stock(item, stock).dropDuplicates(["item_key"])


def stamp(matched: Column, as_of, actor: str) -> dict:
    """The four audit columns for matched rows; others keep their values."""
    ts = parse_as_of(as_of)
    day, clock = ts.strftime("%Y-%m-%d"), ts.strftime("%H:%M:%S")
    return {
        "stock_date": F.when(matched, F.lit(day)).otherwise(F.col("stock_date")),
        "updated_by": F.when(matched, F.lit(actor)).otherwise(F.col("updated_by")),
        "updated_date": F.when(matched, F.lit(day)).otherwise(F.col("updated_date")),
        "updated_time": F.when(matched, F.lit(clock)).otherwise(F.col("updated_time")),
    }


def match_products(product: DataFrame, item: DataFrame, stock: DataFrame) -> DataFrame:
    """Products with ``eligible``, ``matched`` and the item's new price and stock."""
    lookup = _item_lookup(item, stock).select(
        F.col("item_key").alias("_key"), F.col("price").alias("_new_price"),
        F.col("on_hand").alias("_new_stock"), F.lit(True).alias("_found"),
    )
    keyed = product.withColumn("_key", trim_unicode(F.col("code")))
    joined = keyed.join(lookup, "_key", "left")
    eligible = product_eligible()
    return joined.withColumns({
        "eligible": eligible,
        "matched": eligible & F.coalesce(F.col("_found"), F.lit(False)),
    })


def refresh_products(product: DataFrame, item: DataFrame, stock: DataFrame,
                     actor: str = DEFAULT_ACTOR, as_of="2024-02-01 08:00:00") -> DataFrame:
    """Products after the refresh; one row per input row, nothing added or removed."""
    m = match_products(product, item, stock)
    matched = F.col("matched")
    updates = {
        "sale_price": F.when(matched, F.col("_new_price")).otherwise(F.col("sale_price")),
        "on_hand": F.when(matched, F.col("_new_stock")).otherwise(F.col("on_hand")),
        **stamp(matched, as_of, actor),
    }
    return m.withColumns(updates).select(*[f.name for f in schemas.CATALOG_PRODUCT.fields])


def match_promotions(promotion: DataFrame, stock: DataFrame) -> DataFrame:
    """Promotions with ``eligible``, ``matched`` and the first stock row's value."""
    first = first_stock_row(stock).select(
        F.col("item_key").alias("_key"), default_zero(F.col("on_hand")).alias("_new_stock"),
        F.lit(True).alias("_found"),
    )
    keyed = promotion.withColumn("_key", trim_unicode(F.col("code")))
    joined = keyed.join(first, "_key", "left")
    eligible = promotion_eligible()
    return joined.withColumns({
        "eligible": eligible,
        "matched": eligible & F.coalesce(F.col("_found"), F.lit(False)),
    })


def refresh_promotions(promotion: DataFrame, stock: DataFrame,
                       actor: str = DEFAULT_ACTOR, as_of="2024-02-01 08:00:00") -> DataFrame:
    """Promotions after the refresh; eligible rows without stock keep every value."""
    m = match_promotions(promotion, stock)
    matched = F.col("matched")
    updates = {
        "on_hand": F.when(matched, F.col("_new_stock")).otherwise(F.col("on_hand")),
        **stamp(matched, as_of, actor),
    }
    return m.withColumns(updates).select(*[f.name for f in schemas.CATALOG_PROMOTION.fields])


def unmatched_codes(matched: DataFrame) -> DataFrame:
    """Eligible rows without a match, counted per trimmed code (repeats included)."""
    return (
        matched.filter(F.col("eligible") & ~F.col("matched"))
        .groupBy(F.col("_key").alias("code"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def refresh_counts(matched: DataFrame, job: str) -> DataFrame:
    """retrieved = eligible rows, updated = matched rows, skipped = the rest."""
    return matched.agg(
        F.count_if(F.col("eligible")).alias("retrieved"),
        F.count_if(F.col("matched")).alias("updated"),
    ).select(
        F.lit(job).alias("job"), "retrieved", "updated",
        (F.col("retrieved") - F.col("updated")).alias("skipped"),
    )


def refresh_summary(product: DataFrame, promotion: DataFrame, item: DataFrame, stock: DataFrame) -> DataFrame:
    return refresh_counts(match_products(product, item, stock), "products").unionByName(
        refresh_counts(match_promotions(promotion, stock), "promotions")
    )


def product_changes(product: DataFrame, item: DataFrame, stock: DataFrame) -> DataFrame:
    """Eligible matched products whose price or stock the refresh changes."""
    m = match_products(product, item, stock).filter("matched")
    differs = (~F.col("sale_price").eqNullSafe(F.col("_new_price"))) | (
        ~F.col("on_hand").eqNullSafe(F.col("_new_stock")))
    return m.filter(differs).select(
        "code",
        F.col("sale_price").alias("old_price"), F.col("_new_price").alias("new_price"),
        F.col("on_hand").alias("old_on_hand"), F.col("_new_stock").alias("new_on_hand"),
    ).distinct()
