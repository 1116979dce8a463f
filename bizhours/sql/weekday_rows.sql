-- Seven rows per listing id, Monday to Sunday, with the raw entry or null.
WITH listings AS (SELECT DISTINCT business_id, hours FROM business)
SELECT business_id,
       unnest(['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday']) AS day,
       unnest([0, 1, 2, 3, 4, 5, 6]) AS day_index,
       unnest([hours.Monday, hours.Tuesday, hours.Wednesday, hours.Thursday,
               hours.Friday, hours.Saturday, hours.Sunday]) AS schedule
FROM listings
