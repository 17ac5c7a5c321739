SELECT * FROM all_sales WHERE property_type = 'Residential'
