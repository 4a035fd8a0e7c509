-- Landed Parquet files that are too small, lack PAR1 at either end, or differ from a listed size.
WITH pq AS (
  SELECT path, size_bytes, head_bytes, tail_bytes FROM landed_files WHERE lower(path) LIKE '%.parquet'
)
SELECT path, 'too_small' AS problem FROM pq WHERE size_bytes < 8
UNION ALL SELECT path, 'bad_head' FROM pq WHERE head_bytes IS DISTINCT FROM '\x50\x41\x52\x31'::BLOB
UNION ALL SELECT path, 'bad_tail' FROM pq WHERE tail_bytes IS DISTINCT FROM '\x50\x41\x52\x31'::BLOB
UNION ALL SELECT DISTINCT pq.path, 'size_mismatch' FROM pq JOIN file_listing l ON l.path = pq.path
  WHERE l.file_size <> pq.size_bytes
