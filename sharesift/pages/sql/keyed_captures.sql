-- Every capture with the kind and key of its URL.
SELECT *,
       coalesce(http_status = 200 AND html IS NOT NULL, false) AS is_good,
       CASE WHEN starts_with(url, 'https://market.example/members/') THEN 'members'
            WHEN starts_with(url, 'https://market.example/figures/') THEN 'figures'
            WHEN starts_with(url, 'https://market.example/company/') THEN 'company'
            WHEN starts_with(url, 'https://research.example/ratings/') THEN 'ratings'
            ELSE 'other' END AS kind,
       regexp_replace(url, '^https://[^/]+/[^/]+/', '') AS page_key
FROM captured_pages
