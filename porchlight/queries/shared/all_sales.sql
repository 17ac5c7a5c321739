SELECT * FROM prepared_records WHERE dataset = 'sold'
