-- Each visitor's events are spelled as one letter each and cut into matches and single other letters.
WITH visits AS (
    SELECT visitor_id, list(seq ORDER BY ts, seq) AS seqs,
           regexp_extract_all(
               string_agg(CASE WHEN event_name IN ('error', 'view', 'cart', 'buy') THEN event_name[1] ELSE '-' END,
                   '' ORDER BY ts, seq),
               'e{2,4}(?:vc)*b?|.') AS pieces
    FROM site_events
    WHERE visitor_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY visitor_id
), placed AS (
    SELECT visitor_id, piece,
           (sum(length(piece)) OVER (PARTITION BY visitor_id ORDER BY piece_no))::BIGINT AS last_place
    FROM (SELECT visitor_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS piece_no FROM visits)
)
SELECT seqs[last_place - length(piece) + 1] AS first_seq, seqs[last_place] AS last_seq, visitor_id,
       len(regexp_extract_all(piece, 'e'))::INT AS error_count, len(regexp_extract_all(piece, 'vc'))::INT AS pair_count,
       piece LIKE '%b' AS bought
FROM placed JOIN visits USING (visitor_id)
WHERE length(piece) > 1
