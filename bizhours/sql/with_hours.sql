-- Listing rows whose hours are present, with their raw day entries.
SELECT business_id,
       hours.Monday AS monday, hours.Tuesday AS tuesday, hours.Wednesday AS wednesday,
       hours.Thursday AS thursday, hours.Friday AS friday, hours.Saturday AS saturday,
       hours.Sunday AS sunday
FROM business
WHERE hours IS NOT NULL
