SELECT review_id, listing_id, product_id, user_id, overall, helpful_votes, brand, main_cat, price
FROM reviews JOIN products USING (product_id)
