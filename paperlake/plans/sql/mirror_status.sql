SELECT key, 'mirror/' || key AS dest_key, size::BIGINT AS bytes, true AS ok FROM archives
