SELECT * EXCLUDE any_item
FROM (SELECT *, coalesce(*COLUMNS(* EXCLUDE (ticker, period_pos, fiscal_year, reporting_date))) AS any_item
      FROM yearly_statements)
WHERE any_item IS NOT NULL
