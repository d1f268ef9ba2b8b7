SELECT shipping_line, count(*) AS events, count(*) * 100e0 / sum(count(*)) OVER () AS share_pct
FROM parsed WHERE shipping_line IS NOT NULL GROUP BY 1
