SELECT p.product_id, rank, partner_id, together,
    together * (SELECT count(DISTINCT basket) FROM basket_items) / (a.baskets * b.baskets) AS lift
FROM partners p
JOIN basket_counts a ON a.product_id = p.product_id JOIN basket_counts b ON b.product_id = partner_id
