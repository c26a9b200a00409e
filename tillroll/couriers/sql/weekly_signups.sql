SELECT floor((registration_date - DATE '2021-01-01') / 7)::BIGINT + 1 AS week_number,
       count(*) AS runners_signed_up
FROM runners
GROUP BY ALL
