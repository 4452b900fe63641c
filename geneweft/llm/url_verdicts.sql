-- The verdict on every page: that of the longest site rule, or else that of the unwanted pages.
WITH sites(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT page_id,
        regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', ['host', 'path', 'query']) p
    FROM pages
), urls AS (
    SELECT page_id, p.path AS path, p.query AS query,
        translate(p.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM parts
), ruled AS (
    SELECT *, (
        SELECT max_by({'name': s.host || s.path, 'verdict': s.verdict}, length(s.host || s.path))
        FROM sites s
        WHERE (u.host = s.host OR ends_with(u.host, '.' || s.host)) AND starts_with(u.path, s.path)
    ) AS site
    FROM urls u
)
SELECT page_id, host, path, site.name AS rule,
    CASE WHEN site IS NOT NULL THEN site.verdict
        WHEN regexp_matches(
                host, '(^|[.-])(bets|betting|casino|escort|pills|poker|porn|viagra|xxx)[.0-9-]')
            OR regexp_matches(
                path || query, '/(cart|checkout|login|logout|signin|signup|wp-admin)($|[/?.])')
            OR path != '' AND regexp_matches(
                path || query, '\.(apk|exe|gif|iso|jpeg|jpg|mp[34]|png|rar|zip)($|\?)')
        THEN 'block' ELSE 'allow' END AS verdict
FROM ruled
