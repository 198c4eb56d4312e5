"""Landing zone processing: file deliveries, headers, contents and column rename rules."""
