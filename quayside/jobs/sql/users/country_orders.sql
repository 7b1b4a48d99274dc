SELECT * FROM orders
WHERE o_orderdate::DATE > DATE '1998-01-01'
    AND o_custkey IN (
        SELECT c_custkey FROM customer JOIN nation ON n_nationkey = c_nationkey
        WHERE n_name = 'NATION_3'
    )
