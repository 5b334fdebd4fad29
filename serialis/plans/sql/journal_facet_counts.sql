SELECT license, apc, seal, count(*) AS journals FROM journals
GROUP BY CUBE (license, apc, seal)
HAVING count(*) > 0
