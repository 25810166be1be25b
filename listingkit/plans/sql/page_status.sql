-- Status of every captured page: the first rule that holds.
WITH p AS (
    SELECT page_id, url, site, html, regexp_extract(html, '(?is)<title\b[^>]*>(.*?)</title>', 1) AS title
    FROM page_captures
)
SELECT page_id, url,
       CASE WHEN starts_with(title, '404') OR regexp_matches(html, '(?i)<h1\b[^>]*>(?:<[^>]*>)*Такой страницы') THEN 'not_found'
            WHEN contains(lower(title), 'капча') OR contains(lower(title), 'captcha') THEN 'challenge'
            WHEN site IN ('авто.ру', 'автору')
                 AND (contains(url, 'auth') OR contains(html, 'Войдите, чтобы пользоваться сервисом дальше')) THEN 'login_wall'
            WHEN contains(html, 'Объявление снято с публикации') THEN 'withdrawn'
            WHEN NOT regexp_matches(lower(html), '</html>\s*$') THEN 'truncated'
            ELSE 'ok' END AS status
FROM p
