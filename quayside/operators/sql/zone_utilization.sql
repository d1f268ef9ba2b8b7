SELECT zone, count(*) AS events, count(*) * 100e0 / sum(count(*)) OVER () AS share_pct
FROM parsed WHERE zone IS NOT NULL GROUP BY 1
