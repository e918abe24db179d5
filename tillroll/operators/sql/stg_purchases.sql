-- Staged ordinary sales.
WITH {staging}
SELECT * FROM purchases
