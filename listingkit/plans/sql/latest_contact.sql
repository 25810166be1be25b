-- Latest logged contact value per link with its status.
WITH last AS (
    SELECT link, phone, logged_at FROM (
        SELECT *, row_number() OVER (PARTITION BY link ORDER BY log_seq DESC) AS rn FROM contact_log
    ) WHERE rn = 1
)
SELECT link,
       CASE WHEN phone IS NULL OR phone IN ('автомобиль продан', 'ошибка при получении номера') THEN NULL ELSE phone END AS phone,
       CASE WHEN phone = 'автомобиль продан' THEN 'sold'
            WHEN phone IS NULL OR phone = 'ошибка при получении номера' THEN 'error' ELSE 'ok' END AS status,
       logged_at
FROM last
