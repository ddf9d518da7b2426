-- Repayment pace of every loan from its stored columns.
SELECT financing_id, partner_id,
       CASE WHEN days_since_disbursement > 0 AND expected_days > 0 AND total_repayment_amount > 0
            THEN round((amount_repaid::DOUBLE / days_since_disbursement) / (total_repayment_amount::DOUBLE / expected_days), 2)
            ELSE 0 END AS repayment_pace
FROM financings
