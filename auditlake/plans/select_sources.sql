-- Landed files under pod=*/**/eventType=Login whose name matches *.*.
SELECT path FROM landed_files WHERE regexp_full_match(path, 'pod=[^/]*/([^/]+/)*eventType=Login/([^/]+/)*[^/]*\.[^/]*')
