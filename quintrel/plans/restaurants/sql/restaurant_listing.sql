SELECT
    oid, restaurant_id, name, borough, cuisine,
    address.building AS building, address.street AS street, address.zipcode AS zipcode,
    address.coord[1] AS longitude,
    address.coord[2] AS latitude,
    street || ', ' || zipcode || ', in building ' || building AS address_line,
    CASE WHEN isfinite(latitude) AND isfinite(longitude) THEN array_to_string([
        regexp_replace(degrees::VARCHAR::DECIMAL(38, 25)::VARCHAR, '(\.\d+?)0*$', '\1')
        FOR degrees IN [latitude, longitude]
    ], '%2C') END AS map_query,
    coalesce(len(reviews), 0)::INTEGER AS review_count
FROM restaurants
