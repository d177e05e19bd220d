WITH RECURSIVE namings AS (
    SELECT DISTINCT item_code AS sku, nullif(item_name, '') AS name
    FROM open_report
    WHERE item_code <> ''
),
links AS (
    SELECT DISTINCT one.sku, other.sku AS linked FROM namings one JOIN namings other USING (name)
),
relatives AS (
    SELECT sku, sku AS kin FROM namings
    UNION
    SELECT r.sku, linked FROM relatives r JOIN links ON links.sku = kin
)
SELECT sku, min(kin) AS family_sku, count(*) AS family_size FROM relatives GROUP BY sku
