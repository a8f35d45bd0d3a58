-- The three customers who spent most on each book.
WITH totals AS (
    SELECT book, customer_name, sum(price) AS total
    FROM book_orders
    WHERE book IS NOT NULL AND customer_name IS NOT NULL AND isfinite(price)
    GROUP BY book, customer_name
)
SELECT
    book,
    row_number() OVER (PARTITION BY book ORDER BY round(total, 2) DESC, customer_name)::INT AS place,
    customer_name,
    total
FROM totals
QUALIFY place <= 3
