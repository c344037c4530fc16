SELECT
    deduction_id, recovered_amount, net_loss,
    round(ifnull(recovered_amount, 0)::DECIMAL(26, 8), 2)::DOUBLE AS staged_recovered_amount,
    round(ifnull(net_loss, 0)::DECIMAL(26, 8), 2)::DOUBLE AS staged_net_loss
FROM fact_deductions
