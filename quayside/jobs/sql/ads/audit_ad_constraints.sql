WITH counts AS (
    SELECT count(*) AS n_rows,
        count(*) - count(DISTINCT ad_id) AS "primary_key:ad_id",
        count(*) - count(COLUMNS(* EXCLUDE (label, click_date, view_date, loaded_at)))
            AS "not_null:\0",
        count(*) FILTER (length(ad_name) > 255) AS "max_length:ad_name",
        count(*) FILTER (length(label) > 32) AS "max_length:label",
        count(*) FILTER (length(device) > 50) AS "max_length:device",
        count(*) FILTER (length(geo) > 100) AS "max_length:geo",
        count(*) FILTER (bid < 0) AS "non_negative:bid",
        count(*) FILTER (impressions < 0) AS "non_negative:impressions",
        count(*) FILTER (clicks < 0) AS "non_negative:clicks",
        count(*) FILTER (cost < 0) AS "non_negative:cost"
    FROM ad_feed
)
SELECT split_part(name, ':', 1) AS rule, split_part(name, ':', 2) AS column_name, violations, n_rows
FROM counts UNPIVOT (violations FOR name IN (COLUMNS(* EXCLUDE (n_rows))))
