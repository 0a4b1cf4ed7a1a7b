"""DuckDB equivalents of the queries in ``llm.queries`` that can be expressed in SQL."""

CONVERSATION_DIGESTS_SQL = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text)
               AS spoken,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text)
               AS trained
    FROM turns GROUP BY conv_id)
SELECT conv_id, n_turns, sha256(spoken) AS turns_sha256, length(trained) AS loss_chars,
       sha256(trained) AS loss_sha256
FROM joined
"""

EXACT_COPY_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY html) AS first_id,
           payload_bytes >= 100 AND page_id > first_id AS repeats
    FROM pages)
SELECT page_id, payload_bytes, payload_digest, if(repeats, 'revisit', 'response') AS record_type,
       if(repeats, first_id, NULL) AS refers_to, 3::BIGINT AS n_records
FROM payloads
"""
