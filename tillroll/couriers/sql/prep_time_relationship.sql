SELECT count(*) AS order_count,
       if(count(DISTINCT pizzas) > 1, regr_slope(wait, pizzas), NULL) AS slope,
       if(count(DISTINCT pizzas) > 1, regr_intercept(wait, pizzas), NULL) AS intercept,
       if(count(DISTINCT pizzas) > 1 AND count(DISTINCT wait) > 1, corr(wait, pizzas), NULL)
           AS correlation
FROM delivered_orders
WHERE wait IS NOT NULL
