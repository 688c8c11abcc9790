SELECT nullif(ride_id, '') AS ride_id, nullif(review, '') AS review
FROM ride_reviews
