WITH valid AS (
    SELECT * FROM card_transactions WHERE account_id IS NOT NULL AND ts IS NOT NULL AND amount IS NOT NULL
), special AS (
    SELECT 'large' AS output_name, seq, account_id FROM valid WHERE amount > 500
    UNION ALL SELECT 'refund', seq, account_id FROM valid WHERE amount < 0
    UNION ALL SELECT 'delayed', seq, account_id FROM valid WHERE arrived_at > ts + INTERVAL 60 SECOND
)
SELECT * FROM special
UNION ALL SELECT 'main', seq, account_id FROM valid ANTI JOIN special USING (seq)
UNION ALL SELECT 'invalid', seq, account_id FROM card_transactions ANTI JOIN valid USING (seq)
