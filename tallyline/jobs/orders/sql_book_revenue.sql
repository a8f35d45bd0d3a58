-- Orders, orders with a finite price and revenue per book.
SELECT
    book,
    count(*) AS order_count,
    count(*) FILTER (WHERE isfinite(price)) AS priced_count,
    sum(price) FILTER (WHERE isfinite(price)) AS revenue
FROM book_orders
GROUP BY book
