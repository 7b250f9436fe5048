SELECT *
FROM counted_updates
