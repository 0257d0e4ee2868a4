round({source}::VARCHAR::DECIMAL(38, 22), 2)
