SELECT * FROM shop_orders WHERE greatest(created_at, updated_at) >= TIMESTAMP '2025-01-25'
