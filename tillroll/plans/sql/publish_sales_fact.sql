SELECT * EXCLUDE (money, unit_money, day) FROM sales
