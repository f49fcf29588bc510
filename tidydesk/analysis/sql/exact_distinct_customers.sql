SELECT coalesce(r.business_domain, 'All') AS business_domain, coalesce(r.month, 'All') AS month,
    count(*) AS interactions, count(DISTINCT person_id) AS customers
FROM interaction_rows r
WHERE recorded_date IS NOT NULL
GROUP BY CUBE (r.business_domain, r.month)
HAVING count(*) > 0
