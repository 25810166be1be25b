-- Extractor of every captured search page of a known site.
SELECT * FROM (
    SELECT page_id, snapshot_id,
           CASE WHEN site IN ('авто.ру', 'автору') THEN
                    CASE WHEN contains(url, 'cabinet') OR contains(url, 'agency') THEN 'cabinet'
                         WHEN string_split(url, '/')[5] = 'cars' THEN 'autoru_cards'
                         ELSE 'autoru_commercial' END
                WHEN site = 'авито' THEN
                    CASE WHEN contains(url, 'avtomobili') THEN 'avito_cars' ELSE 'avito_cards' END
           END AS extractor
    FROM page_captures WHERE snapshot_id IS NOT NULL
) WHERE extractor IS NOT NULL
