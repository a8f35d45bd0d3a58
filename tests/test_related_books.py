"""Test book recommendations against brute force and check their shuffle volume. All orders are synthetic."""

import math
import random
import string
from collections import defaultdict
from itertools import product

import pytest

from tallyline.jobs.orders.sales import related_books
from tallyline.sources.tables import BOOK_ORDERS
from tests.support import make_dataframe, rows


def brute_force_related_books(orders, top_n):
    buyers_by_book = defaultdict(set)
    for _, customer, book, price in orders:
        if None not in (customer, book, price) and 0 < price < math.inf:
            buyers_by_book[book].add(customer)
    for book, buyers in sorted(buyers_by_book.items()):
        overlaps = [
            (other, len(buyers & other_buyers), len(buyers | other_buyers))
            for other, other_buyers in buyers_by_book.items()
            if other != book
        ]
        related = [
            (other, shared_count, shared_count / union_count)
            for other, shared_count, union_count in overlaps
            if shared_count >= 2
        ]
        related.sort(key=lambda entry: (-entry[2], entry[0]))
        yield from (
            (book, rank, *entry) for rank, entry in enumerate(related[:top_n], 1)
        )


def shuffled(task_metrics, unit):
    return sum(
        task["Shuffle Write Metrics"][f"Shuffle {unit} Written"]
        for task in task_metrics
    )


def make_co_purchase_orders(num_books, title_length):
    """Build orders for two customers who buy the same books, so every pair of books is related."""
    rng = random.Random(0)
    titles = [
        "".join(rng.choices(string.ascii_letters, k=title_length))
        for _ in range(num_books)
    ]
    return [
        (0, customer, title, 1.0) for customer in ("ann", "bob") for title in titles
    ]


@pytest.mark.parametrize("broadcast_limit, size", [("10m", 3), ("-1", 50)])
def test_matches_brute_force_on_edge_case_and_duplicate_orders(
    spark, set_conf, many_partitions, broadcast_limit, size
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng = random.Random(size)
    edge_cases = [
        None,
        "",
        " ",
        "a",
        "A",
        "a ",
        "\xe9",
        "e\u0301",
        "\uffff",
        "\U0001f642",
    ]
    customers = [*edge_cases, *map(str, range(30))]
    books = [*edge_cases, *map(str, range(20))]
    prices = [1.0] * 15 + [None, 0.0, -1.0, math.nan, math.inf]
    orders = [
        (i % 7, rng.choice(customers), rng.choice(books), rng.choice(prices))
        for i in range(400)
    ]
    orders += orders[::3] + [(0, "library", book, 1.0) for book in books[::2]]
    orders += [
        (0, customer, f"tied {book}", 1.0)
        for customer in ("ann", "bob")
        for book in edge_cases
    ]
    assert rows(
        related_books(make_dataframe(spark, BOOK_ORDERS, orders), size=size)
    ) == list(brute_force_related_books(orders, size))


@pytest.mark.parametrize(
    "orders",
    [[], [(0, None, "A", 1.0), (0, "ann", None, 1.0)], [(0, "ann", "A", 1.0)] * 2],
)
def test_returns_no_rows_without_shared_buyers(spark, orders):
    assert rows(related_books(make_dataframe(spark, BOOK_ORDERS, orders))) == []


def test_pairs_are_shuffled_without_their_titles(spark, set_conf, task_metrics_of):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    num_books, title_length = 100, 5_000
    orders_df = make_dataframe(
        spark, BOOK_ORDERS, make_co_purchase_orders(num_books, title_length)
    )
    task_metrics, _ = task_metrics_of(lambda: related_books(orders_df))
    assert shuffled(task_metrics, "Bytes") < 20 * num_books * title_length


def test_pairs_with_one_shared_buyer_are_shuffled_only_twice(
    spark, set_conf, task_metrics_of
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Arrange the books in a square grid with one distinct buyer per row and per column.
    grid_size = 60
    books = product(range(grid_size), repeat=2)
    orders = [
        (0, customer, f"{row} {column}", 1.0)
        for row, column in books
        for customer in (f"row {row}", f"column {column}")
    ]
    task_metrics, related_df = task_metrics_of(
        lambda: related_books(make_dataframe(spark, BOOK_ORDERS, orders))
    )
    assert rows(related_df) == []
    assert shuffled(task_metrics, "Records") < 3 * grid_size * math.comb(grid_size, 2)
