-- Every listing row: id, trading flag as boolean, keys, and the seven raw day entries.
SELECT business_id,
       is_open <> 0 AS is_open,
       state, city, postal_code,
       hours.Monday AS monday, hours.Tuesday AS tuesday, hours.Wednesday AS wednesday,
       hours.Thursday AS thursday, hours.Friday AS friday, hours.Saturday AS saturday,
       hours.Sunday AS sunday
FROM business
