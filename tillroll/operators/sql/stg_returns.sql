-- Staged returns and cancellations.
WITH {staging}
SELECT * FROM returns
