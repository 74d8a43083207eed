SELECT * EXCLUDE (category_id), price - cogs AS margin FROM products WHERE margin < 0
