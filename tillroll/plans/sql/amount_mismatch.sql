SELECT *, amount - price * quantity AS difference
FROM order_lines
WHERE abs(difference) > 0.2::DOUBLE OR NOT isfinite(difference)
