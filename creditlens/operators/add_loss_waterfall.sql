-- add_loss_waterfall: recovery and loss waterfall per tape row.
-- uses: fact_loan
SELECT source_row_number, net_recovery, principal_recovery_applied, gross_principal_shortfall, net_credit_loss,
       net_cash_return
FROM fact_loan
