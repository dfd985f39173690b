-- credit_economics_summary: matured cash flows, losses, recovery and pricing ratios.
-- uses: fact_loan
WITH a AS (
    SELECT count(*) AS loans, sum(funded_amount) AS funded_exposure,
           CAST(sum(CAST(is_default_strict AS INTEGER)) AS BIGINT) AS defaults,
           sum(total_payment) AS total_cash_received, sum(principal_received) AS principal_received,
           sum(interest_received) AS interest_received, sum(late_fees_received) AS late_fees_received,
           sum(recoveries) AS gross_recoveries, sum(collection_recovery_fee) AS collection_cost,
           sum(net_recovery) AS net_recoveries, sum(principal_recovery_applied) AS principal_recoveries_applied,
           sum(gross_principal_shortfall) AS gross_principal_shortfall, sum(net_credit_loss) AS net_credit_loss,
           sum(net_cash_return) AS ncr
    FROM fact_loan
    WHERE is_model_eligible AND issue_date IS NOT NULL AND funded_amount IS NOT NULL AND is_contractually_mature
)
SELECT loans, funded_exposure, defaults, defaults / nullif(loans, 0) AS default_rate,
       total_cash_received, principal_received, interest_received, late_fees_received, gross_recoveries,
       collection_cost, net_recoveries, principal_recoveries_applied, gross_principal_shortfall, net_credit_loss,
       principal_recoveries_applied / nullif(gross_principal_shortfall, 0) AS observed_recovery_rate,
       net_credit_loss / nullif(gross_principal_shortfall, 0) AS observed_lgd_proxy,
       net_credit_loss / nullif(funded_exposure, 0) AS net_credit_loss_rate,
       interest_received / nullif(funded_exposure, 0) AS interest_income_rate_proxy,
       net_credit_loss / nullif(interest_received, 0) AS loss_to_interest_ratio,
       (interest_received - net_credit_loss) / nullif(funded_exposure, 0) AS pricing_cushion_proxy,
       ncr / nullif(funded_exposure, 0) AS net_cash_return_proxy,
       (total_cash_received - collection_cost) / nullif(funded_exposure, 0) AS net_cash_multiple
FROM a
