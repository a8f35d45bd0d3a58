"""Reports over typed book orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from tallyline.functions.numbers import is_finite, money_sum
from tallyline.jobs import job
from tallyline.operators.ordered import write_sorted
from tallyline.operators.ranking import top_per_group
from tallyline.operators.sql import conform_to_schema, register
from tallyline.plans.lineage import ScratchSpace, lasting, workspace
from tallyline.plans.partitioning import repartition_for_parallelism
from tallyline.sources.tables import BOOK_ORDERS


@job(orders=BOOK_ORDERS)
def sql_report(
    orders: DataFrame,
    sql: str,
    record_type: str,
    *,
    view: str = "book_sales",
    fields: Sequence[str] = (),
) -> DataFrame:
    """Run a caller's SQL over the orders, which it knows as ``view``.

    ``fields`` limits what the SQL can see. A result that does not fit ``record_type`` is refused.
    """
    register(orders, view, fields)
    return conform_to_schema(orders.sparkSession.sql(sql), record_type)


@job(orders=BOOK_ORDERS)
def best_customers(orders: DataFrame, *, size: int = 3) -> DataFrame:
    """List the customers who spent most on each book, net of refunds.

    Orders without a book, a name or a finite price are left out. Totals are compared to the cent, and
    ties go by name.
    """
    usable = orders.where("book IS NOT NULL AND customer_name IS NOT NULL").where(
        is_finite("price")
    )
    totals = usable.groupBy("book", "customer_name").agg(
        money_sum("price").alias("total")
    )
    leaders = top_per_group(
        totals, ["book"], [F.round("total", 2).desc(), "customer_name"], size
    )
    return leaders.select("book", "place", "customer_name", "total")


@job(orders=BOOK_ORDERS)
def related_books(orders: DataFrame, *, size: int = 3) -> DataFrame:
    """Rank for each book the others that two or more of its buyers also bought, by the overlap of their buyers.

    ``similarity`` is the buyers of both over the buyers of either, and ties go by book. Refunds and unpriced orders
    do not count. Of two shared buyers the lesser is the biggest buyer of neither book, so each book's biggest
    buyer is left out of the pairing and looked up afterwards. A customer who buys everything thus makes no pairs.

    Pairs far outnumber orders, so they hold numbers in place of titles and names. Books are numbered in the order
    of their titles, and customers in the order of how many books they bought.
    """
    paid = (
        orders.where((col("price") > 0) & is_finite("price"))
        .select("book", "customer_name")
        .dropna()
    )
    with workspace(orders.sparkSession) as scratch:
        titles = scratch.materialize(
            _with_row_number(
                paid.select("book").distinct(), ["book"], "book_no", scratch
            )
        )
        named = scratch.materialize(
            paid.join(titles, "book").select("book_no", "customer_name").distinct()
        )
        baskets = named.groupBy("customer_name").count()
        customers = _with_row_number(
            baskets, ["count", "customer_name"], "customer_no", scratch
        )
        bought = scratch.materialize(
            named.join(customers, "customer_name").select("book_no", "customer_no")
        )
        books = bought.groupBy("book_no").agg(
            count("*").alias("buyers"), F.max("customer_no").alias("biggest")
        )
        books = scratch.materialize(books)

        pairs = (
            _count_shared_buyers(bought, books)
            .join(books, "book_no")
            .join(_with_other_prefix(books), "other_book_no")
        )
        both_ways = pairs.selectExpr(
            "stack(2, book_no, other_book_no, other_book_no, book_no) AS (book_no, other_book_no)",
            "shared_buyers",
            "shared_buyers / (buyers + other_buyers - shared_buyers) AS similarity",
        )
        best = top_per_group(
            both_ways, ["book_no"], [desc("similarity"), "other_book_no"], size
        )
        best = best.join(titles, "book_no").join(
            _with_other_prefix(titles), "other_book_no"
        )
        return lasting(
            best.select("book", "place", "other_book", "shared_buyers", "similarity")
        )


def _count_shared_buyers(bought: DataFrame, books: DataFrame) -> DataFrame:
    """Each pair of books with two or more ``shared_buyers``, in one direction.

    The book with the bigger ``biggest`` buyer comes first. That customer cannot have bought the other book without
    being its biggest buyer too, so only the other book's biggest buyer needs to be looked up.

    Purchases are joined by merging, since their numbers compress so well that far too many would be broadcast.
    """
    lesser = repartition_for_parallelism(
        bought.join(books, "book_no").where("customer_no != biggest"), "customer_no"
    )
    paired = lesser.join(
        _with_other_prefix(lesser).hint("merge"),
        expr("customer_no = other_customer_no"),
    )
    paired = paired.where(
        "biggest > other_biggest OR (biggest = other_biggest AND book_no < other_book_no)"
    )
    pairs = paired.groupBy("book_no", "other_book_no", "other_biggest").count()

    also = bought.selectExpr("book_no", "customer_no AS other_biggest", "1 AS also")
    pairs = pairs.join(also.hint("merge"), ["book_no", "other_biggest"], "left")
    pairs = pairs.selectExpr(
        "book_no", "other_book_no", "count + nvl(also, 0) AS shared_buyers"
    )
    return pairs.where("shared_buyers >= 2")


def _with_row_number(
    rows: DataFrame, order: Sequence[str], name: str, scratch: ScratchSpace
) -> DataFrame:
    return write_sorted(rows, order, scratch.new_path()).withColumnRenamed(
        "place", name
    )


def _with_other_prefix(rows: DataFrame) -> DataFrame:
    return rows.toDF(*(f"other_{name}" for name in rows.columns))
