-- uses: country_orders
SELECT o_orderkey AS order_id, o_custkey AS user_id, o_orderdate::DATE AS order_date,
    try_cast(o_totalprice::VARCHAR AS DECIMAL(18, 2)) AS total_amount
FROM country_orders
