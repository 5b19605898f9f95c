-- One row per distinct review id.
SELECT DISTINCT listing_id, id, date, reviewer_id, reviewer_name, comments FROM reviews
