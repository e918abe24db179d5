-- Association rules with support, confidence and lift (pairs in at least 20 baskets, confidence >= 0.3).
WITH {staging},
b AS (SELECT DISTINCT invoice_id, stock_code FROM purchases WHERE invoice_id IS NOT NULL),
n AS (SELECT count(DISTINCT invoice_id) AS n FROM b),
s AS (SELECT stock_code, count(*) AS k FROM b GROUP BY stock_code),
p AS (
    SELECT x.stock_code AS antecedent, y.stock_code AS consequent, count(*) AS pair_count
    FROM b x JOIN b y ON x.invoice_id = y.invoice_id AND x.stock_code <> y.stock_code
    GROUP BY 1, 2 HAVING count(*) >= 20
)
SELECT antecedent, consequent, pair_count,
       pair_count / n AS support,
       pair_count / sa.k AS confidence,
       (pair_count / sa.k) / (sc.k / n) AS lift
FROM p JOIN s sa ON sa.stock_code = antecedent JOIN s sc ON sc.stock_code = consequent, n
WHERE pair_count / sa.k >= 0.3
