(ai_maturity_score IS NULL OR employee_satisfaction_score IS NULL OR customer_satisfaction IS NULL)
