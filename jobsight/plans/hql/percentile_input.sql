-- Order totals per status, the input of the exact percentile job.
SELECT o_orderstatus, o_totalprice
FROM orders
WHERE o_totalprice IS NOT NULL
