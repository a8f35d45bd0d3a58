-- For each book, the three others whose buyers overlap most with its own.
WITH bought AS (
    SELECT book, customer_name, count(*) OVER (PARTITION BY book) AS buyers
    FROM book_orders
    WHERE book IS NOT NULL AND customer_name IS NOT NULL AND isfinite(price) AND price > 0
    GROUP BY book, customer_name
),
pairs AS (
    SELECT
        own.book, other.book AS other_book, count(*) AS shared_buyers,
        count(*) / (own.buyers + other.buyers - count(*)) AS similarity
    FROM bought AS own JOIN bought AS other ON own.customer_name = other.customer_name AND own.book != other.book
    GROUP BY own.book, other.book, own.buyers, other.buyers
    HAVING count(*) >= 2
)
SELECT
    book, row_number() OVER (PARTITION BY book ORDER BY similarity DESC, other_book)::INT AS place,
    other_book, shared_buyers, similarity
FROM pairs
QUALIFY place <= 3
