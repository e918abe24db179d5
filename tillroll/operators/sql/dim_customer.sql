-- The customer dimension: metrics, global RFM quintiles, code and segment.
WITH {staging}, {customers}
SELECT * FROM dim
