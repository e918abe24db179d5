-- Per-customer purchase metrics as of 2011-12-09.
WITH {staging}, {customers}
SELECT * FROM agg
