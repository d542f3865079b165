-- What url_verdicts returns: rules for sites first, then terms that stand on their own in the address.
WITH terms AS (
    SELECT unnest(['camgirls', 'cialis', 'escorts', 'hentai', 'keygen', 'milf', 'porn', 'porno', 'pornstar', 'viagra', 'warez', 'xxx']) AS term, 1 AS strict
    UNION ALL
    SELECT unnest(['adult', 'bet', 'betting', 'bonus', 'casino', 'cheap', 'crack', 'dating', 'erotic', 'girls', 'hot', 'jackpot', 'loans',
                   'naked', 'nude', 'payday', 'pills', 'poker', 'replica', 'serial', 'sex', 'sexy', 'singles', 'slots', 'torrent', 'webcam']), 0
),
rules(verdict, site, start) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
parts AS (
    SELECT row_number() OVER () AS row, page_id, url,
           translate(regexp_extract(url, '://([^/?#]*)([^?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(url, '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
),
ruled AS (
    SELECT row, arg_max(site || start, length(site || start)) AS rule, arg_max(verdict, length(site || start)) AS verdict
    FROM parts JOIN rules ON (host = site OR ends_with(host, '.' || site)) AND starts_with(path, start)
    GROUP BY row
),
found AS (
    SELECT row, sum(strict) AS strict, sum(1 - strict) AS soft
    FROM parts JOIN terms ON regexp_matches(lower(url_decode(url)), '(^|[\x00-\x2F\x3A-\x60\x7B-\x7F])' || term || '([\x00-\x2F\x3A-\x60\x7B-\x7F]|$)')
    GROUP BY row
)
SELECT page_id, coalesce(host, '') AS host, coalesce(path, '') AS path, rule,
       coalesce(ruled.verdict, CASE WHEN strict > 0 OR soft > 1 THEN 'block' ELSE 'allow' END) AS verdict,
       coalesce(strict, 0)::BIGINT AS strict, coalesce(soft, 0)::BIGINT AS soft
FROM parts LEFT JOIN ruled USING (row) LEFT JOIN found USING (row)
