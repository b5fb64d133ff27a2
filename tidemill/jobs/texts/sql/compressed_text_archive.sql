SELECT unnest(['gzip', 'bzip2', 'deflate', 'sequence_file']) AS archive_kind, doc_id, length(text) AS char_count,
       md5(text) AS text_md5
FROM documents
WHERE text IS NOT NULL
