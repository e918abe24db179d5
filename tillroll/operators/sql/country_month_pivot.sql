-- Monthly purchase revenue pivoted per line country, 2009-12 to 2011-12, with the total.
WITH {staging}
SELECT country,
       CAST(sum(line_revenue) FILTER (WHERE year(invoice_date) = 2009 AND month(invoice_date) = 12) AS DECIMAL(28,2)) AS m_2009_12,
       CAST(sum(line_revenue) FILTER (WHERE year(invoice_date) = 2010 AND month(invoice_date) = 1) AS DECIMAL(28,2)) AS m_2010_01,
       CAST(sum(line_revenue) FILTER (WHERE year(invoice_date) = 2010 AND month(invoice_date) = 2) AS DECIMAL(28,2)) AS m_2010_02,
       CAST(sum(line_revenue) FILTER (WHERE year(invoice_date) = 2010 AND month(invoice_date) = 3) AS DECIMAL(28,2)) AS m_2010_03,
       CAST(sum(line_revenue) FILTER (WHERE year(invoice_date) = 2010 AND month(invoice_date) = 4) AS DECIMAL(28,2)) AS m_2010_04,
       CAST(sum(line_revenue) FILTER (WHERE year(invoice_date) = 2010 AND month(invoice_date) = 5) AS DECIMAL(28,2)) AS m_2010_05,
       CAST(sum(line_revenue) FILTER (WHERE year(invoice_date) = 2010 AND month(invoice_date) = 6) AS DECIMAL(28,2)) AS m_2010_06,
       CAST(sum(line_revenue) FILTER (WHERE year(invoice_date) = 2010 AND month(invoice_date) = 7) AS DECIMAL(28,2)) AS m_2010_07,
       CAST(sum(line_revenue) FILTER (WHERE year(invoice_date) = 2010 AND month(invoice_date) = 8) AS DECIMAL(28,2)) AS m_2010_08,
       CAST(sum(line_revenue) FILTER (WHERE year(invoice_date) = 2010 AND month(invoice_date) = 9) AS DECIMAL(28,2)) AS m_2010_09,
       CAST(sum(line_revenue) FILTER (WHERE year(invoice_date) = 2010 AND month(invoice_date) = 10) AS DECIMAL(28,2)) AS m_2010_10,
       CAST(sum(line_revenue) FILTER (WHERE year(invoice_date) = 2010 AND month(invoice_date) = 11) AS DECIMAL(28,2)) AS m_2010_11,
       CAST(sum(line_revenue) FILTER (WHERE year(invoice_date) = 2010 AND month(invoice_date) = 12) AS DECIMAL(28,2)) AS m_2010_12,
       CAST(sum(line_revenue) FILTER (WHERE year(invoice_date) = 2011 AND month(invoice_date) = 1) AS DECIMAL(28,2)) AS m_2011_01,
       CAST(sum(line_revenue) FILTER (WHERE year(invoice_date) = 2011 AND month(invoice_date) = 2) AS DECIMAL(28,2)) AS m_2011_02,
       CAST(sum(line_revenue) FILTER (WHERE year(invoice_date) = 2011 AND month(invoice_date) = 3) AS DECIMAL(28,2)) AS m_2011_03,
       CAST(sum(line_revenue) FILTER (WHERE year(invoice_date) = 2011 AND month(invoice_date) = 4) AS DECIMAL(28,2)) AS m_2011_04,
       CAST(sum(line_revenue) FILTER (WHERE year(invoice_date) = 2011 AND month(invoice_date) = 5) AS DECIMAL(28,2)) AS m_2011_05,
       CAST(sum(line_revenue) FILTER (WHERE year(invoice_date) = 2011 AND month(invoice_date) = 6) AS DECIMAL(28,2)) AS m_2011_06,
       CAST(sum(line_revenue) FILTER (WHERE year(invoice_date) = 2011 AND month(invoice_date) = 7) AS DECIMAL(28,2)) AS m_2011_07,
       CAST(sum(line_revenue) FILTER (WHERE year(invoice_date) = 2011 AND month(invoice_date) = 8) AS DECIMAL(28,2)) AS m_2011_08,
       CAST(sum(line_revenue) FILTER (WHERE year(invoice_date) = 2011 AND month(invoice_date) = 9) AS DECIMAL(28,2)) AS m_2011_09,
       CAST(sum(line_revenue) FILTER (WHERE year(invoice_date) = 2011 AND month(invoice_date) = 10) AS DECIMAL(28,2)) AS m_2011_10,
       CAST(sum(line_revenue) FILTER (WHERE year(invoice_date) = 2011 AND month(invoice_date) = 11) AS DECIMAL(28,2)) AS m_2011_11,
       CAST(sum(line_revenue) FILTER (WHERE year(invoice_date) = 2011 AND month(invoice_date) = 12) AS DECIMAL(28,2)) AS m_2011_12,
       CAST(sum(line_revenue) AS DECIMAL(28,2)) AS total
FROM purchases
WHERE invoice_date BETWEEN DATE '2009-12-01' AND DATE '2011-12-31'
GROUP BY country
