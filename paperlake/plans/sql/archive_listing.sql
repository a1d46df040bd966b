SELECT key, size::BIGINT AS size, modified FROM archives WHERE starts_with(key, 'pdf/')
