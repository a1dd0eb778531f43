WITH ${lines}
SELECT raw_title, title, count(*) AS lines FROM lines GROUP BY raw_title, title
