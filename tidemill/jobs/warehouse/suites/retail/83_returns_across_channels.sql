-- How are the returned pieces of an item divided, where all channels had some in a year?
SELECT item_sk, d_year, channel, pieces / nullif(all_pieces, 0) AS part_of_item
FROM (
    SELECT *, sum(pieces) OVER per_item AS all_pieces, count(pieces) OVER per_item AS channels
    FROM (
        SELECT item_sk, d_year, channel, sum(return_quantity) AS pieces FROM refunds JOIN days USING (date_sk)
        GROUP BY ALL
    ) yearly
    WINDOW per_item AS (PARTITION BY item_sk, d_year)
) shared
WHERE channels = 3
