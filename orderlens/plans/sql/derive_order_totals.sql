-- Money of each landing with a JSON object body: top-level fields, else the last integer totals entry.
WITH feed AS (
    SELECT landing_id, any_value(body) AS body FROM order_feed GROUP BY landing_id
), d AS (
    SELECT landing_id, body::JSON AS doc FROM feed WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), t AS (
    SELECT d.landing_id, e.id, e.value, e.idx
    FROM d, LATERAL (
        SELECT it->>'$.id' AS id, (it->>'$.value')::BIGINT AS value, i AS idx
        FROM (SELECT unnest(json_extract(d.doc, '$.totals[*]')) AS it, generate_subscripts(json_extract(d.doc, '$.totals[*]'), 1) AS i)
        WHERE json_type(it, '$.value') IN ('BIGINT', 'UBIGINT')
    ) e
), last_totals AS (
    SELECT landing_id,
           arg_max(value, idx) FILTER (WHERE id = 'Items') AS items,
           arg_max(value, idx) FILTER (WHERE id = 'Shipping') AS shipping,
           arg_max(value, idx) FILTER (WHERE id = 'Discounts') AS discounts,
           arg_max(value, idx) FILTER (WHERE id = 'Tax') AS tax
    FROM t GROUP BY landing_id
), parts AS (
    SELECT d.landing_id,
           CASE WHEN json_type(doc, '$.totalValue') IN ('BIGINT', 'UBIGINT') THEN (doc->>'$.totalValue')::BIGINT END AS total_field,
           CASE WHEN json_type(doc, '$.value') IN ('BIGINT', 'UBIGINT') THEN (doc->>'$.value')::BIGINT END AS value_field,
           coalesce(CASE WHEN json_type(doc, '$.itemsValue') IN ('BIGINT', 'UBIGINT') THEN (doc->>'$.itemsValue')::BIGINT END, lt.items) AS items_value,
           coalesce(CASE WHEN json_type(doc, '$.shippingValue') IN ('BIGINT', 'UBIGINT') THEN (doc->>'$.shippingValue')::BIGINT END, lt.shipping) AS shipping_value,
           coalesce(CASE WHEN json_type(doc, '$.discountsValue') IN ('BIGINT', 'UBIGINT') THEN (doc->>'$.discountsValue')::BIGINT END, lt.discounts) AS discounts_value,
           coalesce(CASE WHEN json_type(doc, '$.taxValue') IN ('BIGINT', 'UBIGINT') THEN (doc->>'$.taxValue')::BIGINT END, lt.tax) AS tax_value
    FROM d LEFT JOIN last_totals lt USING (landing_id)
)
SELECT landing_id,
       coalesce(total_field, value_field,
                CASE WHEN items_value IS NOT NULL OR shipping_value IS NOT NULL OR discounts_value IS NOT NULL OR tax_value IS NOT NULL
                     THEN (coalesce(items_value, 0) + coalesce(shipping_value, 0) - coalesce(discounts_value, 0) + coalesce(tax_value, 0))::BIGINT
                END) AS total_value,
       items_value, shipping_value, discounts_value, tax_value
FROM parts
