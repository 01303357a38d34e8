SELECT country, count(*) AS listings,
    regr_slope(ln(price_in_usd), ln(area)) AS elasticity,
    exp(regr_intercept(ln(price_in_usd), ln(area)) + elasticity * ln(100)) AS price_at_100,
    regr_r2(ln(price_in_usd), ln(area)) AS r_squared
FROM measured_listings
WHERE unit_price IS NOT NULL
GROUP BY country
HAVING listings >= 30 AND count(DISTINCT area) > 1 AND count(DISTINCT price_in_usd) > 1
