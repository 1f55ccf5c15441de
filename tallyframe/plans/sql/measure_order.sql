[
    'ai_adoption_rate', 'ai_maturity_score', 'ai_training_hours', 'ai_budget_percentage',
    'productivity_change_percent', 'employee_satisfaction_score', 'revenue_growth_percent'
]
