-- Orders and revenue per raw campaign source, medium and campaign; NULL labelled after grouping.
SELECT coalesce(utm_source, '(none)') AS utm_source, coalesce(utm_medium, '(none)') AS utm_medium,
       coalesce(utm_campaign, '(none)') AS utm_campaign, orders, revenue FROM (
  SELECT utm_source, utm_medium, utm_campaign, count(*)::BIGINT AS orders, coalesce(sum(total_value), 0)::BIGINT AS revenue
  FROM shop_orders WHERE sales_channel = '1' AND timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' GROUP BY 1, 2, 3
  ORDER BY revenue DESC, utm_source ASC NULLS LAST, utm_medium ASC NULLS LAST, utm_campaign ASC NULLS LAST LIMIT 200)
