SELECT CASE WHEN present(k.agent) THEN lower(k.agent) END AS agent, month_of(s.sold_at) AS sale_month, s.feed,
    count(*) AS effective_sales, count(DISTINCT s.customer_id) AS customers,
    CAST(coalesce(sum(s.amount), 0) AS DECIMAL(28, 2)) AS revenue, CAST(coalesce(sum(s.points), 0) AS BIGINT) AS points
FROM clean_sales s
JOIN best_match_attribution b USING (feed, source_file, row_no)
JOIN clean_sales_cases c ON c.source_file = b.case_file AND c.row_no = b.case_row
LEFT JOIN latest_contacts k ON k.contact_id = c.contact_id AND present(k.contact_id)
WHERE b.verdict = 'Venta efectiva'
GROUP BY 1, 2, 3
