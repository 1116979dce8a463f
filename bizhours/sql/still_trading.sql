-- Listing rows that have not shut down.
SELECT business_id, state, city, postal_code FROM business WHERE is_open <> 0
