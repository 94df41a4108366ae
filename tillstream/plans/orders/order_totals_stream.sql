SELECT productId AS key,
    '{' || concat_ws(',', '"productId":' || to_json(productId), '"totalQuantity":' || sum(quantity))
        || '}' AS value
FROM parsed_orders GROUP BY productId
