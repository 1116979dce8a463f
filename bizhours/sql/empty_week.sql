-- Per listing id with hours: whether no day has an entry.
SELECT DISTINCT business_id,
       coalesce(hours.Monday, hours.Tuesday, hours.Wednesday, hours.Thursday,
                hours.Friday, hours.Saturday, hours.Sunday) IS NULL AS empty
FROM business
WHERE hours IS NOT NULL
