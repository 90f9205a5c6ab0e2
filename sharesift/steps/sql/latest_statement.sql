FROM yearly_statements QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY period_pos) = 1
