-- Why, and at what cost, are web orders returned by someone of the buyer's standing?
SELECT r_reason_desc, avg(return_quantity) AS pieces, avg(refunded_cash::DOUBLE) AS cash, avg(fee::DOUBLE) AS fees
FROM refunds JOIN reasons USING (reason_sk) JOIN profiles sender USING (cdemo_sk)
JOIN profiles buyer ON buyer.cdemo_sk = refunded_cdemo_sk
WHERE channel = 'web' AND sender.cd_marital_status = buyer.cd_marital_status
  AND sender.cd_education_status = buyer.cd_education_status
GROUP BY ALL
