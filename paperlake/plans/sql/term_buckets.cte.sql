terms AS (
    SELECT DISTINCT term FROM (SELECT unnest(words) AS term FROM tokens)
),
term_bytes AS (
    SELECT term, hex(encode(term)) AS hx, octet_length(encode(term)) AS n FROM terms
),
term_blocks AS (
    -- Little-endian 32-bit blocks of the UTF-8 bytes; the tail block is 0 when absent.
    SELECT term, n,
           list_transform(range(n // 4), lambda i:
               ('0x0' || substr(hx, 8 * i + 7, 2) || substr(hx, 8 * i + 5, 2)
                      || substr(hx, 8 * i + 3, 2) || substr(hx, 8 * i + 1, 2))::UBIGINT) AS blocks,
           ('0x0' || substr(hx, 8 * (n // 4) + 7, 2) || substr(hx, 8 * (n // 4) + 5, 2)
                  || substr(hx, 8 * (n // 4) + 3, 2) || substr(hx, 8 * (n // 4) + 1, 2))::UBIGINT AS tail
    FROM term_bytes
),
term_mixed AS (
    -- MurmurHash3 x86-32, seed 42: mix(k) = rotl(k * c1, 15) * c2; h = rotl(h ^ mix(k), 13) * 5 + n1.
    SELECT term, n,
           list_reduce(list_prepend(42::UBIGINT, list_transform(blocks, lambda k:
               (((((k * 3432918353) % 4294967296) << 15) | (((k * 3432918353) % 4294967296) >> 17))
                 % 4294967296 * 461845907) % 4294967296)),
               lambda h, m: ((((xor(h, m) << 13) | (xor(h, m) >> 19)) % 4294967296) * 5 + 3864292196)
                            % 4294967296) AS h0,
           (((((tail * 3432918353) % 4294967296) << 15) | (((tail * 3432918353) % 4294967296) >> 17))
             % 4294967296 * 461845907) % 4294967296 AS tail_mix
    FROM term_blocks
),
term_final AS (
    SELECT term, xor(xor(h0, tail_mix), n::UBIGINT) AS h1 FROM term_mixed
),
term_fmix1 AS (
    SELECT term, (xor(h1, h1 >> 16) * 2246822507) % 4294967296 AS h2 FROM term_final
),
term_fmix2 AS (
    SELECT term, (xor(h2, h2 >> 13) * 3266489909) % 4294967296 AS h3 FROM term_fmix1
),
buckets AS (
    -- Width 65,536 divides 2^32, so the unsigned remainder equals Spark's non-negative modulo.
    SELECT term, (xor(h3, h3 >> 16) % 65536)::INTEGER AS idx FROM term_fmix2
),
