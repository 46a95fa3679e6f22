-- Price on quantity and discount by Cramer's rule, with and without an intercept.
WITH valid AS (
    SELECT unnest([false, true]) AS has_intercept, l_quantity AS q, l_discount AS d, l_extendedprice AS p
    FROM lineitem WHERE isfinite(l_quantity) AND isfinite(l_discount) AND isfinite(l_extendedprice)
), origins AS (
    SELECT has_intercept, count(*) AS n, var_pop(p) AS variance, if(has_intercept, avg(q), 0) AS q0,
        if(has_intercept, avg(d), 0) AS d0, if(has_intercept, avg(p), 0) AS p0
    FROM valid GROUP BY has_intercept
), products AS (
    SELECT has_intercept, favg((q - q0) ^ 2) AS qq, favg((d - d0) ^ 2) AS dd, favg((p - p0) ^ 2) AS pp,
        favg((q - q0) * (d - d0)) AS qd, favg((q - q0) * (p - p0)) AS qp, favg((d - d0) * (p - p0)) AS dp
    FROM valid JOIN origins USING (has_intercept) GROUP BY has_intercept
), solved AS (
    SELECT *, nullif(qq * dd - qd * qd, 0) AS determinant,
        (qp * dd - dp * qd) / determinant AS w_quantity, (dp * qq - qp * qd) / determinant AS w_discount
    FROM products JOIN origins USING (has_intercept)
)
SELECT has_intercept, n, p0 - w_quantity * q0 - w_discount * d0 AS intercept, w_quantity, w_discount,
    pp - w_quantity * qp - w_discount * dp AS mse, 1 - mse / nullif(variance, 0) AS r2
FROM solved
